-- Cancelled reservations and payments (each once) added back to their existing lots.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement),
c AS (SELECT DISTINCT ref_movement_id FROM m WHERE doc_kind = 'CANCEL' AND ref_movement_id IS NOT NULL),
t AS (SELECT m.* FROM c JOIN m ON m.movement_id = c.ref_movement_id
      WHERE m.doc_kind IN ('RESERVE', 'PAYMENT') AND m.lot_id IS NOT NULL),
s AS (SELECT lot_id,
             SUM(CASE WHEN doc_kind = 'RESERVE' THEN COALESCE(amount, 0)
                      ELSE COALESCE(amount, 0) - COALESCE(released_amount, 0) END) AS b,
             SUM(CASE WHEN doc_kind = 'RESERVE' THEN -COALESCE(amount, 0) ELSE COALESCE(released_amount, 0) END) AS r
      FROM t GROUP BY lot_id)
SELECT s.lot_id, CAST(COALESCE(f.balance, 0) + s.b AS DECIMAL(18,2)) AS balance_new,
       CAST(COALESCE(f.reserved, 0) + s.r AS DECIMAL(18,2)) AS reserved_new
FROM s JOIN fund_lot f ON f.id = s.lot_id
