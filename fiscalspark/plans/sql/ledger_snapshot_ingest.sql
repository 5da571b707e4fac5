-- Ledger snapshot ingest: per table, rows, distinct whole rows, '' text cells and rows with a NULL first column.
SELECT 'reservation' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM reservation)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN department_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN cost_center_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN source_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN transfer_no = '' THEN 1 ELSE 0 END)
         + (CASE WHEN region = '' THEN 1 ELSE 0 END)
         + (CASE WHEN reserved_type = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first
FROM reservation
UNION ALL
SELECT 'reservation_category' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM reservation_category)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN activity_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN budget_code = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first
FROM reservation_category
UNION ALL
SELECT 'reservation_item' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM reservation_item)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN transfer_no = '' THEN 1 ELSE 0 END)
         + (CASE WHEN book_number = '' THEN 1 ELSE 0 END)
         + (CASE WHEN description = '' THEN 1 ELSE 0 END)
         + (CASE WHEN account_code = '' THEN 1 ELSE 0 END)
         + (CASE WHEN category_code = '' THEN 1 ELSE 0 END)
         + (CASE WHEN activity_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN status_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN reserved_type = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first
FROM reservation_item
UNION ALL
SELECT 'reservation_bank' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM reservation_bank)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum(0), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first
FROM reservation_bank
UNION ALL
SELECT 'bank_account' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM bank_account)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN cash_account = '' THEN 1 ELSE 0 END)
         + (CASE WHEN account_name = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first
FROM bank_account
UNION ALL
SELECT 'category' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM category)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN name = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first
FROM category
UNION ALL
SELECT 'expense_rule' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM expense_rule)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN expense_type = '' THEN 1 ELSE 0 END)
         + (CASE WHEN account_no = '' THEN 1 ELSE 0 END)
         + (CASE WHEN sub_account_no = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_first
FROM expense_rule
UNION ALL
SELECT 'system_config' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM system_config)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN config_key = '' THEN 1 ELSE 0 END)
         + (CASE WHEN config_value = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE config_key IS NULL) AS BIGINT) AS null_first
FROM system_config
UNION ALL
SELECT 'batch_registry' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM batch_registry)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN round_no = '' THEN 1 ELSE 0 END)
         + (CASE WHEN interface_type = '' THEN 1 ELSE 0 END)
         + (CASE WHEN batch_name = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE round_no IS NULL) AS BIGINT) AS null_first
FROM batch_registry
UNION ALL
SELECT 'fund_lot' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM fund_lot)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN lot_type = '' THEN 1 ELSE 0 END)
         + (CASE WHEN status = '' THEN 1 ELSE 0 END)
         + (CASE WHEN department_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN cost_center_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN activity_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN source_id = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first
FROM fund_lot
UNION ALL
SELECT 'fund_movement' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM fund_movement)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN doc_kind = '' THEN 1 ELSE 0 END)
         + (CASE WHEN status = '' THEN 1 ELSE 0 END)
         + (CASE WHEN unit_code = '' THEN 1 ELSE 0 END)
         + (CASE WHEN region = '' THEN 1 ELSE 0 END)
         + (CASE WHEN department_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN cost_center_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN activity_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN source_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN budget_code = '' THEN 1 ELSE 0 END)
         + (CASE WHEN description = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE movement_id IS NULL) AS BIGINT) AS null_first
FROM fund_movement
UNION ALL
SELECT 'budget_request' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM budget_request)) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum((CASE WHEN request_code = '' THEN 1 ELSE 0 END)
         + (CASE WHEN status = '' THEN 1 ELSE 0 END)
         + (CASE WHEN activity_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN source_id = '' THEN 1 ELSE 0 END)
         + (CASE WHEN budget_code = '' THEN 1 ELSE 0 END)
         + (CASE WHEN description = '' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first
FROM budget_request
