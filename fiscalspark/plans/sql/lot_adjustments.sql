-- Posted adjustments: amount leaves lot_id and arrives at to_lot_id; existing lots only.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement),
a AS (SELECT * FROM m WHERE doc_kind = 'ADJUST' AND status = '80201' AND amount IS NOT NULL),
d AS (SELECT lot_id, -amount AS delta FROM a WHERE lot_id IS NOT NULL
      UNION ALL SELECT to_lot_id, amount FROM a WHERE to_lot_id IS NOT NULL),
s AS (SELECT lot_id, SUM(delta) AS delta FROM d GROUP BY lot_id)
SELECT s.lot_id, CAST(s.delta AS DECIMAL(18,2)) AS delta,
       CAST(COALESCE(f.balance, 0) + s.delta AS DECIMAL(18,2)) AS balance_new
FROM s JOIN fund_lot f ON f.id = s.lot_id
