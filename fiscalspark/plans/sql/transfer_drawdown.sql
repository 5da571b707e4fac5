-- Pending transfers poured into their pool's eligible lots in id order; the last lot takes the rest.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement),
dem AS (
  SELECT NULLIF(department_id, '') AS dep, NULLIF(cost_center_id, '') AS cc, budget_year AS yr, category_id AS cat,
         SUM(amount) AS demand
  FROM m WHERE doc_kind = 'TRANSFER' AND status = '80101' AND amount > 0 GROUP BY 1, 2, 3, 4),
l AS (
  SELECT id, NULLIF(department_id, '') AS dep, NULLIF(cost_center_id, '') AS cc, budget_year AS yr, category_id AS cat,
         allocated, transferred, GREATEST(COALESCE(allocated, 0) - COALESCE(transferred, 0), 0) AS cap
  FROM fund_lot WHERE NULLIF(lot_type, '') IS NULL OR lot_type NOT IN ('T', 'R')),
r AS (
  SELECT *, COALESCE(SUM(cap) OVER (PARTITION BY dep, cc, yr, cat ORDER BY id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior,
         id = MAX(id) OVER (PARTITION BY dep, cc, yr, cat) AS is_last
  FROM l),
t AS (
  SELECT r.id, r.allocated, r.transferred,
         CASE WHEN r.is_last THEN GREATEST(dem.demand - r.prior, 0)
              ELSE LEAST(r.cap, GREATEST(dem.demand - r.prior, 0)) END AS taken
  FROM r JOIN dem
    ON r.dep IS NOT DISTINCT FROM dem.dep AND r.cc IS NOT DISTINCT FROM dem.cc
   AND r.yr IS NOT DISTINCT FROM dem.yr AND r.cat IS NOT DISTINCT FROM dem.cat)
SELECT id AS lot_id, CAST(taken AS DECIMAL(18,2)) AS taken,
       CAST(COALESCE(transferred, 0) + taken AS DECIMAL(18,2)) AS transferred_new,
       CAST(COALESCE(allocated, 0) - (COALESCE(transferred, 0) + taken) AS DECIMAL(18,2)) AS balance_new
FROM t
