-- Posted reservations lower the balance and raise the reserved amount of existing lots.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement),
s AS (SELECT lot_id, SUM(amount) AS t FROM m
      WHERE doc_kind = 'RESERVE' AND status = '80201' AND amount IS NOT NULL AND lot_id IS NOT NULL GROUP BY lot_id)
SELECT s.lot_id, CAST(s.t AS DECIMAL(18,2)) AS reserved_total,
       CAST(COALESCE(f.balance, 0) - s.t AS DECIMAL(18,2)) AS balance_new,
       CAST(COALESCE(f.reserved, 0) + s.t AS DECIMAL(18,2)) AS reserved_new
FROM s JOIN fund_lot f ON f.id = s.lot_id
