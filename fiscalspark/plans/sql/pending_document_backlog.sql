-- Saved but unconfirmed documents per kind and budget year.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement)
SELECT doc_kind, budget_year, COUNT(DISTINCT doc_id) AS documents, COUNT(*) AS lines,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM m WHERE status IN ('80101', 'R') GROUP BY 1, 2
