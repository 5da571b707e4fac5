WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement WHERE doc_kind = 'RECEIPT_EXTRA'),
docs AS (
  SELECT doc_id, bool_or(doc_date IS NULL OR plan_id IS NULL OR quarter IS NULL) AS incomplete
  FROM m GROUP BY doc_id HAVING bool_or(status = 'R')
)
SELECT m.movement_id, m.doc_id,
  (SELECT arg_min(c.code, c.id) FROM budget_code c
   WHERE c.budget_year = m.budget_year AND c.product_id = m.product_id AND c.activity_id = m.activity_id AND c.activity_id <> ''
     AND c.category_id = m.category_id AND c.source_id = m.source_id AND c.source_id <> '') AS budget_code,
  CASE WHEN r.id IS NULL THEN 'no_header' WHEN docs.incomplete THEN 'blocked' ELSE 'posted' END AS outcome,
  CASE WHEN r.id IS NOT NULL AND NOT docs.incomplete THEN 'C' ELSE nullif(m.status, '') END AS new_status
FROM m JOIN docs USING (doc_id) LEFT JOIN budget_request r ON r.id = m.doc_id AND r.request_type = 2
