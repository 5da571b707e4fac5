-- Round codes of saved transfer documents: 2-digit year, unit, 4-digit running number per (year, unit).
WITH d AS (
  SELECT doc_id, MIN(budget_year) AS budget_year, MIN(CASE WHEN trim(unit_code) <> '' THEN unit_code END) AS unit_code
  FROM fund_movement WHERE doc_kind = 'TRANSFER' AND status = '80101' GROUP BY doc_id),
n AS (SELECT *, row_number() OVER (PARTITION BY budget_year, unit_code ORDER BY doc_id) AS k
      FROM d WHERE budget_year IS NOT NULL AND unit_code IS NOT NULL)
SELECT doc_id, budget_year, unit_code,
       CASE WHEN k <= 9999 THEN lpad(CAST(budget_year % 100 AS VARCHAR), 2, '0') || unit_code || lpad(CAST(k AS VARCHAR), 4, '0') END
         AS round_code
FROM n
