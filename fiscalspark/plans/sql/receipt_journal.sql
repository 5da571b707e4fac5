-- Receipt journal: one debit per pending receipt line and expense rule, final-budget name.
WITH m AS (
  SELECT DISTINCT ON (movement_id) movement_id, doc_id, doc_kind, status, budget_year, round_no,
         NULLIF(department_id, '') AS department_id, NULLIF(cost_center_id, '') AS cost_center_id,
         category_id, plan_id, product_id, NULLIF(activity_id, '') AS activity_id,
         NULLIF(source_id, '') AS source_id, NULLIF(budget_code, '') AS budget_code,
         giver_account_id, receiver_account_id, amount, doc_date, NULLIF(description, '') AS description,
         created_by, created_on
  FROM fund_movement WHERE doc_kind = 'RECEIPT'),
s AS (SELECT m.* FROM m WHERE status = 'R'),
er AS (SELECT category_id, NULLIF(expense_type, '') AS expense_type, NULLIF(account_no, '') AS account_no,
              NULLIF(sub_account_no, '') AS sub_account_no FROM expense_rule),
acct AS (SELECT id, NULLIF(cash_account, '') AS cash_account FROM bank_account),
led AS (SELECT NULLIF(config_value, '') AS ledger_id FROM system_config WHERE config_key = 'Ledger'),
fin AS (SELECT NULLIF(config_value, '') AS final_budget_name FROM system_config WHERE config_key = 'FinalBudgetName'),
j AS (SELECT s.*, er.expense_type, er.account_no, er.sub_account_no,
             row_number() OVER (PARTITION BY doc_id ORDER BY movement_id, expense_type, account_no, sub_account_no) AS line_number, led.ledger_id, fin.final_budget_name
      FROM s LEFT JOIN er ON er.category_id = s.category_id
      LEFT JOIN led ON TRUE LEFT JOIN fin ON TRUE)
SELECT
  concat('BUDGET_WD_', budget_year, '_20260422000000') AS web_batch_no,
  'Web Budget' AS user_je_source_name,
  concat(doc_kind, ' ', doc_id) AS reference4,
  concat(doc_kind, ' ', doc_id) AS reference5,
  ledger_id,
  CAST(NULL AS VARCHAR) AS user_je_category_name,
  strftime(doc_date, '%Y-%m-%d') AS transfer_date,
  upper(strftime(doc_date, '%Y-%b-%d')) AS default_effective_date,
  'B' AS actual_flag,
  final_budget_name AS budget_encumbrance_name,
  'THB' AS currency_code,
  CAST(NULL AS VARCHAR) AS attribute3,
  CAST(doc_id AS VARCHAR) AS attribute4,
  CAST(line_number AS INTEGER) AS line_number,
  '2900600000' AS segment1,
  '2900600000' AS segment2,
  CAST(budget_year % 100 AS INTEGER) AS segment3,
  source_id AS segment4,
  lpad(COALESCE(CAST(CASE WHEN plan_id = 90000 THEN 0 ELSE plan_id END AS VARCHAR), '0'), 5, '0') AS segment5,
  lpad(COALESCE(CAST(product_id AS VARCHAR), '0'), 5, '0') AS segment6,
  lpad(COALESCE(activity_id, '0'), 5, '0') AS segment7,
  expense_type AS segment8,
  COALESCE((SELECT arg_min(c.code, c.id) FROM budget_code c
            WHERE c.budget_year = j.budget_year AND c.product_id = j.product_id AND c.category_id = j.category_id
              AND c.activity_id = j.activity_id AND c.activity_id <> '' AND NULLIF(c.source_id, '') IS NULL),
           '00000000000000000000') AS segment9,
  account_no AS segment10,
  sub_account_no AS segment11,
  '00' AS segment12,
  '000' AS segment13,
  amount AS entered_dr,
  amount AS accounted_dr,
  CAST(NULL AS DECIMAL(18,2)) AS entered_cr,
  CAST(NULL AS DECIMAL(18,2)) AS accounted_cr,
  concat('BUDGET_WD_', budget_year, '_20260422000000') AS reference1,
  created_by,
  CAST(NULL AS BIGINT) AS last_updated_by,
  created_on AS creation_date,
  CAST(NULL AS TIMESTAMP) AS last_update_date,
  description AS reference10,
  CAST(NULL AS VARCHAR) AS encumbrance_type,
  COALESCE(CAST(round_no AS VARCHAR), CAST(doc_id AS VARCHAR)) AS transferno,
  CAST(NULL AS VARCHAR) AS receipient_account,
  CAST(NULL AS VARCHAR) AS sender_account,
  'I' AS type,
  'RECEIPT' AS transfertype
FROM j
