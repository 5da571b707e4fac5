-- Summed balance and count of eligible lots (type not T or R; NULL type eligible) per pool.
SELECT NULLIF(department_id, '') AS department_id, NULLIF(cost_center_id, '') AS cost_center_id,
       budget_year, category_id,
       CAST(SUM(balance) AS DECIMAL(28,2)) AS available, COUNT(*) AS lots
FROM fund_lot
WHERE NULLIF(lot_type, '') IS NULL OR lot_type NOT IN ('T', 'R')
GROUP BY 1, 2, 3, 4
