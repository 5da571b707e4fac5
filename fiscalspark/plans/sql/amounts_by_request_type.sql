-- Amount per request type as columns, per category within a plan.
SELECT budget_year, form_type, plan_id, category_id,
       CAST(COALESCE(SUM(CASE WHEN request_type IS NULL OR request_type = 7 THEN amount END), 0) AS DECIMAL(28,2)) AS base,
       CAST(COALESCE(SUM(CASE WHEN request_type = 4 THEN amount END), 0) AS DECIMAL(28,2)) AS withheld,
       CAST(COALESCE(SUM(CASE WHEN request_type = 5 THEN amount END), 0) AS DECIMAL(28,2)) AS amendment,
       CAST(COALESCE(SUM(CASE WHEN request_type = 6 THEN amount END), 0) AS DECIMAL(28,2)) AS proposed_allocation,
       CAST(COALESCE(SUM(CASE WHEN request_type = 8 THEN amount END), 0) AS DECIMAL(28,2)) AS amendment_request
FROM budget_request WHERE request_type IS NULL OR request_type IN (7, 4, 5, 6, 8)
GROUP BY 1, 2, 3, 4
