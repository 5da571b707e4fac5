-- Missing required fields (NULL or blank) of fund-document lines and draft plan lines.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement),
f AS (
  SELECT movement_id, doc_id, unnest([
    CASE WHEN doc_kind IN ('RECEIPT', 'RECEIPT_EXTRA') AND doc_date IS NULL THEN 'missing_doc_date' END,
    CASE WHEN doc_kind IN ('RECEIPT', 'RECEIPT_EXTRA') AND plan_id IS NULL THEN 'missing_plan_id' END,
    CASE WHEN doc_kind IN ('RECEIPT', 'RECEIPT_EXTRA') AND quarter IS NULL THEN 'missing_quarter' END,
    CASE WHEN doc_kind = 'TRANSFER' AND COALESCE(trim(region), '') = '' THEN 'missing_region' END,
    CASE WHEN doc_kind = 'TRANSFER' AND COALESCE(trim(unit_code), '') = '' THEN 'missing_unit_code' END,
    CASE WHEN doc_kind = 'TRANSFER' AND doc_date IS NULL THEN 'missing_doc_date' END,
    CASE WHEN doc_kind = 'TRANSFER' AND giver_account_id IS NULL THEN 'missing_giver_account_id' END,
    CASE WHEN doc_kind = 'TRANSFER' AND receiver_account_id IS NULL THEN 'missing_receiver_account_id' END,
    CASE WHEN doc_kind = 'RETURN' AND doc_date IS NULL THEN 'missing_doc_date' END,
    CASE WHEN doc_kind = 'RETURN' AND COALESCE(trim(department_id), '') = '' THEN 'missing_department_id' END,
    CASE WHEN doc_kind = 'RETURN' AND COALESCE(trim(cost_center_id), '') = '' THEN 'missing_cost_center_id' END,
    CASE WHEN doc_kind = 'RETURN' AND budget_year IS NULL THEN 'missing_budget_year' END,
    CASE WHEN doc_kind = 'RETURN' AND COALESCE(trim(source_id), '') = '' THEN 'missing_source_id' END,
    CASE WHEN doc_kind = 'RETURN' AND COALESCE(trim(unit_code), '') = '' THEN 'missing_unit_code' END,
    CASE WHEN doc_kind = 'RETURN' AND COALESCE(trim(description), '') = '' THEN 'missing_description' END]) AS rule
  FROM m)
SELECT 'fund_movement' AS record_table, movement_id AS record_id, doc_id, rule, 'error' AS severity
FROM f WHERE rule IS NOT NULL
UNION ALL
SELECT 'budget_request', id, CAST(NULL AS BIGINT), 'missing_budget_code', 'error'
FROM budget_request WHERE status = 'B' AND COALESCE(trim(budget_code), '') = ''
