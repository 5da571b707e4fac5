-- Plan allocation journal: allocated plus amended amounts of the draft lines of budget year 2568, form type 1.
WITH r AS (
  SELECT id, budget_year, form_type, NULLIF(request_code, '') AS request_code, category_id, plan_id, product_id,
         NULLIF(activity_id, '') AS activity_id, NULLIF(source_id, '') AS source_id,
         NULLIF(budget_code, '') AS budget_code,
         CAST(COALESCE(allocated, 0) + COALESCE(amended, 0) AS DECIMAL(18,2)) AS post_amount,
         created_by, created_on, updated_by, updated_on
  FROM budget_request
  WHERE budget_year = 2568 AND form_type = 1 AND status = 'B'
    AND (request_type IS NULL OR request_type <> 2) AND NOT COALESCE(is_dummy, FALSE)
    AND COALESCE(allocated, 0) + COALESCE(amended, 0) <> 0),
er AS (SELECT category_id, NULLIF(expense_type, '') AS expense_type, NULLIF(account_no, '') AS account_no,
              NULLIF(sub_account_no, '') AS sub_account_no FROM expense_rule),
cat AS (SELECT id, NULLIF(name, '') AS name FROM category),
led AS (SELECT NULLIF(config_value, '') AS ledger_id FROM system_config WHERE config_key = 'Ledger'),
fin AS (SELECT NULLIF(config_value, '') AS final_budget_name FROM system_config WHERE config_key = 'FinalBudgetName'),
j AS (SELECT r.*, er.expense_type, er.account_no, er.sub_account_no,
             row_number() OVER (PARTITION BY budget_year, form_type, plan_id ORDER BY r.id, expense_type, account_no, sub_account_no) AS line_number, cat.name AS category_name,
             led.ledger_id, fin.final_budget_name
      FROM r LEFT JOIN er ON er.category_id = r.category_id LEFT JOIN cat ON cat.id = r.category_id
      LEFT JOIN led ON TRUE LEFT JOIN fin ON TRUE)
SELECT
  concat('BUDGET_AL_', budget_year, '_20260422000000') AS web_batch_no,
  'Web Budget' AS user_je_source_name,
  concat('ALLOCATE ', budget_year, ' ', form_type) AS reference4,
  concat('ALLOCATE ', budget_year, ' ', form_type) AS reference5,
  ledger_id,
  'Budget' AS user_je_category_name,
  '2026-04-22' AS transfer_date,
  CAST(NULL AS VARCHAR) AS default_effective_date,
  'B' AS actual_flag,
  final_budget_name AS budget_encumbrance_name,
  'THB' AS currency_code,
  CAST(NULL AS VARCHAR) AS attribute3,
  request_code AS attribute4,
  CAST(line_number AS INTEGER) AS line_number,
  '2900600000' AS segment1,
  '2900600000' AS segment2,
  CAST(budget_year % 100 AS INTEGER) AS segment3,
  source_id AS segment4,
  lpad(COALESCE(CAST(CASE WHEN plan_id = 90000 THEN 0 ELSE plan_id END AS VARCHAR), '0'), 5, '0') AS segment5,
  lpad(COALESCE(CAST(product_id AS VARCHAR), '0'), 5, '0') AS segment6,
  lpad(COALESCE(activity_id, '0'), 5, '0') AS segment7,
  expense_type AS segment8,
  budget_code AS segment9,
  account_no AS segment10,
  sub_account_no AS segment11,
  '00' AS segment12,
  '000' AS segment13,
  post_amount AS entered_dr,
  post_amount AS accounted_dr,
  CAST(NULL AS DECIMAL(18,2)) AS entered_cr,
  CAST(NULL AS DECIMAL(18,2)) AS accounted_cr,
  concat('BUDGET_AL_', budget_year, '_20260422000000') AS reference1,
  created_by,
  updated_by AS last_updated_by,
  created_on AS creation_date,
  updated_on AS last_update_date,
  category_name AS reference10,
  CAST(NULL AS VARCHAR) AS encumbrance_type,
  request_code AS transferno,
  CAST(NULL AS VARCHAR) AS receipient_account,
  CAST(NULL AS VARCHAR) AS sender_account,
  'I' AS type,
  'ALLOCATE' AS transfertype
FROM j
