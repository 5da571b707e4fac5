-- Central carry-forward journal: two legs per category line of an interfaced header (43 columns).
WITH r AS (
  SELECT id, budget_year, NULLIF(department_id, '') AS department_id, NULLIF(cost_center_id, '') AS cost_center_id,
         NULLIF(source_id, '') AS source_id, NULLIF(transfer_no, '') AS transfer_no, transfer_date
  FROM reservation WHERE interface_round IS NOT NULL),
acct AS (SELECT id, NULLIF(cash_account, '') AS cash_account FROM bank_account),
b AS (
  SELECT rb.reservation_id, rb.id AS bank_row_id, g.cash_account AS giver_cash, rc.cash_account AS receiver_cash
  FROM reservation_bank rb LEFT JOIN acct g ON g.id = rb.giver_account_id
  LEFT JOIN acct rc ON rc.id = rb.receiver_account_id),
er AS (SELECT category_id, NULLIF(expense_type, '') AS expense_type, NULLIF(account_no, '') AS account_no,
              NULLIF(sub_account_no, '') AS sub_account_no FROM expense_rule),
cat AS (SELECT id, NULLIF(name, '') AS name FROM category),
led AS (SELECT NULLIF(config_value, '') AS ledger_id FROM system_config WHERE config_key = 'Ledger'),
fin AS (SELECT NULLIF(config_value, '') AS final_budget_name FROM system_config WHERE config_key = 'FinalBudgetName'),
base AS (
  SELECT c.id, c.reservation_id, c.budget_year, c.category_id, c.plan_id, c.product_id,
         NULLIF(c.activity_id, '') AS activity_id, NULLIF(c.budget_code, '') AS budget_code, c.reserved_amount,
         c.created_by, c.created_on, c.updated_by, c.updated_on,
         r.budget_year AS header_year, r.department_id, r.cost_center_id, r.source_id AS header_source,
         r.transfer_no, r.transfer_date, b.bank_row_id, b.giver_cash, b.receiver_cash,
         er.expense_type, er.account_no, er.sub_account_no, cat.name AS category_name,
         led.ledger_id, fin.final_budget_name
  FROM reservation_category c JOIN r ON c.reservation_id = r.id
  LEFT JOIN b ON b.reservation_id = r.id
  LEFT JOIN er ON er.category_id = c.category_id
  LEFT JOIN cat ON cat.id = c.category_id
  LEFT JOIN led ON TRUE LEFT JOIN fin ON TRUE),
legs AS (SELECT base.*, t.leg, t.flag FROM base CROSS JOIN (VALUES ('ENC', 'E'), ('BG', 'B')) t(leg, flag)),
reg AS (
  SELECT NULLIF(round_no, '') AS round_no, batch_name,
         CASE WHEN batch_name LIKE 'ENC%' THEN 'ENC' WHEN batch_name LIKE 'BG%' THEN 'BG' END AS leg
  FROM batch_registry WHERE interface_type = 'O'),
j AS (SELECT legs.*, reg.batch_name FROM legs LEFT JOIN reg ON reg.round_no = legs.transfer_no AND reg.leg = legs.leg),
n AS (
  SELECT j.*, row_number() OVER (
           PARTITION BY reservation_id, leg
           ORDER BY category_id NULLS LAST, plan_id NULLS LAST, id, bank_row_id NULLS LAST,
                    expense_type NULLS LAST, account_no NULLS LAST, sub_account_no NULLS LAST,
                    ledger_id NULLS LAST, final_budget_name NULLS LAST, batch_name NULLS LAST) AS line_number
  FROM j),
journal AS (
  SELECT
    COALESCE(batch_name, concat(leg, '_CARRY_FORWARD_', budget_year, '_',
             strftime(COALESCE(transfer_date, TIMESTAMP '2026-04-22 00:00:00'), '%y%m%d%H%M%S'))) AS web_batch_no,
    'Web Budget' AS user_je_source_name,
    concat('เงินกันเหลื่อมปี ', budget_year, '-', department_id, ' เลขที่เงินกัน ', transfer_no) AS reference4,
    concat('เงินกันเหลื่อมปี ', budget_year, '-', department_id, ' เลขที่เงินกัน ', transfer_no) AS reference5,
    ledger_id,
    CASE WHEN leg = 'ENC' THEN 'Web Encumbrance' ELSE 'Budget - เงินกัน' END AS user_je_category_name,
    strftime(transfer_date, '%Y-%m-%d') AS transfer_date,
    concat(CAST(header_year - 543 AS VARCHAR), CASE WHEN leg = 'ENC' THEN '-SEP-30' ELSE '-OCT-01' END)
      AS default_effective_date,
    flag AS actual_flag,
    CASE WHEN leg = 'BG' THEN final_budget_name END AS budget_encumbrance_name,
    'THB' AS currency_code, CAST(NULL AS VARCHAR) AS attribute3, transfer_no AS attribute4,
    CAST(line_number AS INTEGER) AS line_number,
    department_id AS segment1, cost_center_id AS segment2, CAST(budget_year % 100 AS INTEGER) AS segment3,
    CASE WHEN leg = 'BG' THEN '400' ELSE header_source END AS segment4,
    lpad(COALESCE(CAST(CASE WHEN plan_id = 90000 THEN 0 ELSE plan_id END AS VARCHAR), '0'), 5, '0') AS segment5,
    lpad(COALESCE(CAST(product_id AS VARCHAR), '0'), 5, '0') AS segment6,
    activity_id AS segment7, expense_type AS segment8,
    COALESCE(budget_code, '00000000000000000000') AS segment9,
    account_no AS segment10, sub_account_no AS segment11, '00' AS segment12, '000' AS segment13,
    reserved_amount AS entered_dr, reserved_amount AS accounted_dr,
    CAST(NULL AS DECIMAL(18,2)) AS entered_cr, CAST(NULL AS DECIMAL(18,2)) AS accounted_cr,
    COALESCE(batch_name, concat(leg, '_CARRY_FORWARD_', budget_year, '_',
             strftime(COALESCE(transfer_date, TIMESTAMP '2026-04-22 00:00:00'), '%y%m%d%H%M%S'))) AS reference1,
    created_by, updated_by AS last_updated_by, created_on AS creation_date, updated_on AS last_update_date,
    category_name AS reference10,
    CASE WHEN leg = 'ENC' THEN 'Web Encumbrance' END AS encumbrance_type,
    transfer_no AS transferno,
    CASE WHEN leg = 'ENC' THEN receiver_cash END AS receipient_account,
    CASE WHEN leg = 'BG' THEN giver_cash END AS sender_account,
    CASE WHEN leg = 'ENC' THEN 'O' ELSE 'I' END AS type,
    'CARRYFWD' AS transfertype
  FROM n)
SELECT * FROM journal
