-- Warnings on the category roll-up: amended over amendment request, allocated over total request.
WITH g AS (
  SELECT budget_year, form_type, plan_id, category_id, SUM(amendment_request) AS amendment_request,
         COALESCE(SUM(request), 0) + COALESCE(SUM(amendment_request), 0) AS total_request,
         SUM(allocated) AS allocated, SUM(amended) AS amended
  FROM budget_request WHERE request_type IS NULL OR request_type <> 2 GROUP BY 1, 2, 3, 4)
SELECT budget_year, form_type, plan_id, category_id, 'amendment_over_request' AS rule, 'warning' AS severity
FROM g WHERE amended > amendment_request
UNION ALL
SELECT budget_year, form_type, plan_id, category_id, 'allocation_over_total', 'warning'
FROM g WHERE allocated > total_request
