-- Net balance change per lot from posted reservations, payments and adjustments, once per movement.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement
           WHERE status = '80201' AND amount IS NOT NULL AND doc_kind IN ('RESERVE', 'PAYMENT', 'ADJUST')),
d AS (
  SELECT lot_id, CASE WHEN doc_kind = 'RESERVE' THEN -amount WHEN doc_kind = 'PAYMENT'
                      THEN COALESCE(released_amount, 0) - amount ELSE -amount END AS delta FROM m
  WHERE lot_id IS NOT NULL
  UNION ALL SELECT to_lot_id, amount FROM m WHERE doc_kind = 'ADJUST' AND to_lot_id IS NOT NULL)
SELECT lot_id, CAST(SUM(delta) AS DECIMAL(28,2)) AS delta FROM d GROUP BY lot_id
