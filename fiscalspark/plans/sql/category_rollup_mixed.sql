-- Earlier roll-up: request amounts summed, allocated and amended taken as the maximum.
SELECT budget_year, form_type, plan_id, category_id,
       CAST(SUM(request) AS DECIMAL(28,2)) AS request, CAST(SUM(original_request) AS DECIMAL(28,2)) AS original_request,
       CAST(SUM(withheld) AS DECIMAL(28,2)) AS withheld,
       CAST(SUM(amendment_request) AS DECIMAL(28,2)) AS amendment_request,
       CAST(SUM(total_request) AS DECIMAL(28,2)) AS total_request,
       CAST(MAX(allocated) AS DECIMAL(28,2)) AS allocated, CAST(MAX(amended) AS DECIMAL(28,2)) AS amended,
       COUNT(*) AS lines
FROM budget_request WHERE request_type IS NULL OR request_type <> 2
GROUP BY 1, 2, 3, 4
