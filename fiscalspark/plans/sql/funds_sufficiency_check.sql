-- Pools whose eligible balance does not cover pending transfers or returns, per kind.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement),
d AS (
  SELECT NULLIF(department_id, '') AS dep, NULLIF(cost_center_id, '') AS cc, budget_year AS yr, category_id AS cat,
         doc_kind, SUM(amount) AS demand
  FROM m WHERE doc_kind IN ('TRANSFER', 'RETURN') AND status = '80101'
  GROUP BY 1, 2, 3, 4, 5),
a AS (
  SELECT NULLIF(department_id, '') AS dep, NULLIF(cost_center_id, '') AS cc, budget_year AS yr, category_id AS cat,
         SUM(balance) AS avail
  FROM fund_lot WHERE NULLIF(lot_type, '') IS NULL OR lot_type NOT IN ('T', 'R')
  GROUP BY 1, 2, 3, 4)
SELECT d.dep AS department_id, d.cc AS cost_center_id, d.yr AS budget_year, d.cat AS category_id, d.doc_kind,
       CAST(d.demand AS DECIMAL(28,2)) AS demand, CAST(COALESCE(a.avail, 0) AS DECIMAL(28,2)) AS available,
       CASE WHEN d.doc_kind = 'TRANSFER' THEN 'warning' ELSE 'error' END AS severity
FROM d LEFT JOIN a
  ON d.dep IS NOT DISTINCT FROM a.dep AND d.cc IS NOT DISTINCT FROM a.cc
 AND d.yr IS NOT DISTINCT FROM a.yr AND d.cat IS NOT DISTINCT FROM a.cat
WHERE d.demand > COALESCE(a.avail, 0)
