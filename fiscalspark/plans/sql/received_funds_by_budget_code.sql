-- Receipt lines and amounts per budget year and ledger code; supplementary codes also name the source.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement WHERE doc_kind IN ('RECEIPT', 'RECEIPT_EXTRA')),
coded AS (
  SELECT m.*, (SELECT arg_min(c.code, c.id) FROM budget_code c
               WHERE c.budget_year = m.budget_year AND c.product_id = m.product_id AND c.category_id = m.category_id
                 AND c.activity_id = m.activity_id AND c.activity_id <> ''
                 AND CASE WHEN m.doc_kind = 'RECEIPT' THEN NULLIF(c.source_id, '') IS NULL
                          ELSE c.source_id = m.source_id AND c.source_id <> '' END) AS code
  FROM m)
SELECT budget_year, code AS budget_code, COUNT(*) AS lines,
       COALESCE(SUM(amount) FILTER (doc_kind = 'RECEIPT'), 0) AS regular,
       COALESCE(SUM(amount) FILTER (doc_kind = 'RECEIPT_EXTRA'), 0) AS supplementary
FROM coded GROUP BY budget_year, code
