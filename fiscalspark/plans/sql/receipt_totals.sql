-- Receipt document totals from their instalment lines (once per movement).
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement)
SELECT doc_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS total, COUNT(*) AS lines, COUNT(DISTINCT period_id) AS periods
FROM m WHERE doc_kind IN ('RECEIPT', 'RECEIPT_EXTRA') GROUP BY doc_id
