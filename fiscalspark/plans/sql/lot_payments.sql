-- Posted payments release their reservation and lower the balance by the amount paid.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement),
s AS (SELECT lot_id, SUM(amount) AS paid, SUM(COALESCE(released_amount, 0)) AS released FROM m
      WHERE doc_kind = 'PAYMENT' AND status = '80201' AND amount IS NOT NULL AND lot_id IS NOT NULL GROUP BY lot_id)
SELECT s.lot_id, CAST(s.paid AS DECIMAL(18,2)) AS paid, CAST(s.released AS DECIMAL(18,2)) AS released,
       CAST(COALESCE(f.balance, 0) + s.released - s.paid AS DECIMAL(18,2)) AS balance_new,
       CAST(COALESCE(f.reserved, 0) - s.released AS DECIMAL(18,2)) AS reserved_new
FROM s JOIN fund_lot f ON f.id = s.lot_id
