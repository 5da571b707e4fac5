-- Lot totals and pending transfer/return demand per department and budget year.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement),
l AS (
  SELECT NULLIF(department_id, '') AS department_id, budget_year, COUNT(*) AS lots,
         SUM(received) AS received, SUM(transferred) AS transferred, SUM(reserved) AS reserved, SUM(balance) AS balance
  FROM fund_lot GROUP BY 1, 2),
d AS (
  SELECT NULLIF(department_id, '') AS department_id, budget_year, SUM(amount) AS pending_demand
  FROM m WHERE doc_kind IN ('TRANSFER', 'RETURN') AND status = '80101' GROUP BY 1, 2),
k AS (SELECT department_id, budget_year FROM l UNION SELECT department_id, budget_year FROM d)
SELECT k.department_id, k.budget_year, COALESCE(l.lots, 0) AS lots,
       CAST(COALESCE(l.received, 0) AS DECIMAL(28,2)) AS received,
       CAST(COALESCE(l.transferred, 0) AS DECIMAL(28,2)) AS transferred,
       CAST(COALESCE(l.reserved, 0) AS DECIMAL(28,2)) AS reserved,
       CAST(COALESCE(l.balance, 0) AS DECIMAL(28,2)) AS balance,
       CAST(COALESCE(d.pending_demand, 0) AS DECIMAL(28,2)) AS pending_demand
FROM k
LEFT JOIN l ON k.department_id IS NOT DISTINCT FROM l.department_id AND k.budget_year IS NOT DISTINCT FROM l.budget_year
LEFT JOIN d ON k.department_id IS NOT DISTINCT FROM d.department_id AND k.budget_year IS NOT DISTINCT FROM d.budget_year
