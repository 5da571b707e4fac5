-- Saved returns admitted in order against their pool, then cut from eligible lots in id order: per lot.
WITH RECURSIVE m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement),
l AS (
  SELECT id, NULLIF(department_id, '') AS dep, NULLIF(cost_center_id, '') AS cc, budget_year AS yr, category_id AS cat,
         balance, refunded, GREATEST(COALESCE(balance, 0), 0) AS cap
  FROM fund_lot WHERE NULLIF(lot_type, '') IS NULL OR lot_type NOT IN ('T', 'R')),
pb AS (SELECT dep, cc, yr, cat, SUM(COALESCE(balance, 0)) AS bal FROM l GROUP BY 1, 2, 3, 4),
ret AS (
  SELECT movement_id, doc_id, NULLIF(department_id, '') AS dep, NULLIF(cost_center_id, '') AS cc,
         budget_year AS yr, category_id AS cat, amount,
         row_number() OVER (PARTITION BY NULLIF(department_id, ''), NULLIF(cost_center_id, ''), budget_year,
                            category_id ORDER BY movement_id) AS rn
  FROM m WHERE doc_kind = 'RETURN' AND amount > 0),
r2 AS (
  SELECT ret.*, CAST(COALESCE(pb.bal, 0) AS DECIMAL(38,2)) AS bal FROM ret LEFT JOIN pb
    ON ret.dep IS NOT DISTINCT FROM pb.dep AND ret.cc IS NOT DISTINCT FROM pb.cc
   AND ret.yr IS NOT DISTINCT FROM pb.yr AND ret.cat IS NOT DISTINCT FROM pb.cat),
fold AS (
  SELECT dep, cc, yr, cat, rn, movement_id,
         CAST(CASE WHEN amount <= bal THEN bal - amount ELSE bal END AS DECIMAL(38,2)) AS remaining,
         amount <= bal AS admitted
  FROM r2 WHERE rn = 1
  UNION ALL
  SELECT r.dep, r.cc, r.yr, r.cat, r.rn, r.movement_id,
         CAST(CASE WHEN r.amount <= f.remaining THEN f.remaining - r.amount ELSE f.remaining END AS DECIMAL(38,2)),
         r.amount <= f.remaining
  FROM fold f JOIN r2 r
    ON r.dep IS NOT DISTINCT FROM f.dep AND r.cc IS NOT DISTINCT FROM f.cc
   AND r.yr IS NOT DISTINCT FROM f.yr AND r.cat IS NOT DISTINCT FROM f.cat AND r.rn = f.rn + 1),
adm AS (SELECT r2.* FROM r2 JOIN fold ON fold.movement_id = r2.movement_id WHERE fold.admitted),
ar AS (
  SELECT *, SUM(amount) OVER (PARTITION BY dep, cc, yr, cat ORDER BY movement_id) AS hi
  FROM adm),
lr AS (
  SELECT *, SUM(cap) OVER (PARTITION BY dep, cc, yr, cat ORDER BY id) AS hi FROM l),
cuts AS (
  SELECT ar.movement_id, ar.doc_id, lr.id AS lot_id,
         LEAST(ar.hi, lr.hi) - GREATEST(ar.hi - ar.amount, lr.hi - lr.cap) AS amt
  FROM ar JOIN lr
    ON ar.dep IS NOT DISTINCT FROM lr.dep AND ar.cc IS NOT DISTINCT FROM lr.cc
   AND ar.yr IS NOT DISTINCT FROM lr.yr AND ar.cat IS NOT DISTINCT FROM lr.cat
   AND ar.hi - ar.amount < lr.hi AND lr.hi - lr.cap < ar.hi
  WHERE LEAST(ar.hi, lr.hi) - GREATEST(ar.hi - ar.amount, lr.hi - lr.cap) > 0)
SELECT c.lot_id, CAST(SUM(c.amt) AS DECIMAL(18,2)) AS cut_total,
       CAST(COALESCE(ANY_VALUE(f.balance), 0) - SUM(c.amt) AS DECIMAL(18,2)) AS balance_new,
       CAST(COALESCE(ANY_VALUE(f.refunded), 0) + SUM(c.amt) AS DECIMAL(18,2)) AS refunded_new
FROM cuts c JOIN fund_lot f ON f.id = c.lot_id
GROUP BY c.lot_id
