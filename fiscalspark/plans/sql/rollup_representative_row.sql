-- The line lending its descriptive fields to each roll-up group: smallest-id non-dummy line, else smallest id.
SELECT budget_year, form_type, plan_id, category_id, id, NULLIF(request_code, '') AS request_code,
       NULLIF(description, '') AS description, product_id, NULLIF(activity_id, '') AS activity_id,
       NULLIF(source_id, '') AS source_id, NULLIF(budget_code, '') AS budget_code
FROM budget_request WHERE request_type IS NULL OR request_type <> 2
QUALIFY row_number() OVER (PARTITION BY budget_year, form_type, plan_id, category_id
                           ORDER BY COALESCE(is_dummy, FALSE), id) = 1
