-- Movement ids sent more than once, with the number of surplus copies.
SELECT movement_id, COUNT(*) - 1 AS copies FROM fund_movement GROUP BY movement_id HAVING COUNT(*) > 1
