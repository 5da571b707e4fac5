-- Twelve zero-amount monthly rows per base request being confirmed, October first.
SELECT id AS request_id, CAST(s AS INTEGER) AS seq,
       CAST(((s + 8) % 12) + 1 AS INTEGER) AS month,
       CAST(budget_year - 544 + CASE WHEN s >= 4 THEN 1 ELSE 0 END AS INTEGER) AS calendar_year,
       CAST(0 AS DECIMAL(18,2)) AS amount
FROM budget_request, range(1, 13) t(s)
WHERE status = 'B' AND (request_type IS NULL OR request_type = 7) AND budget_year IS NOT NULL
