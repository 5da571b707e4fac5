-- The eligible lot with the smallest id of each pool.
SELECT NULLIF(department_id, '') AS department_id, NULLIF(cost_center_id, '') AS cost_center_id,
       budget_year, category_id, MIN(id) AS lot_id, arg_min_null(balance, id) AS balance
FROM fund_lot
WHERE NULLIF(lot_type, '') IS NULL OR lot_type NOT IN ('T', 'R')
GROUP BY 1, 2, 3, 4
