-- Regional carry-forward journal: two legs per item of a region-P header, segments from the dotted code (42 columns).
WITH r AS (
  SELECT id, budget_year, NULLIF(department_id, '') AS department_id, NULLIF(cost_center_id, '') AS cost_center_id,
         NULLIF(source_id, '') AS source_id, NULLIF(transfer_no, '') AS transfer_no, transfer_date
  FROM reservation WHERE region = 'P'),
acct AS (SELECT id, NULLIF(cash_account, '') AS cash_account FROM bank_account),
b AS (
  SELECT rb.id AS bank_id, g.cash_account AS giver_cash, rc.cash_account AS receiver_cash
  FROM reservation_bank rb LEFT JOIN acct g ON g.id = rb.giver_account_id
  LEFT JOIN acct rc ON rc.id = rb.receiver_account_id),
led AS (SELECT NULLIF(config_value, '') AS ledger_id FROM system_config WHERE config_key = 'Ledger'),
fin AS (SELECT NULLIF(config_value, '') AS final_budget_name FROM system_config WHERE config_key = 'FinalBudgetName'),
base AS (
  SELECT i.id, i.reservation_id, NULLIF(i.description, '') AS description, i.balance_amount,
         i.created_by, i.created_on, i.updated_by, i.updated_on,
         COALESCE(NULLIF(i.transfer_no, ''), r.transfer_no) AS xfer,
         regexp_extract_all(NULLIF(i.account_code, ''), '[^.]+') AS t,
         r.budget_year AS hy, r.department_id, r.cost_center_id, r.source_id, r.transfer_date,
         b.giver_cash, b.receiver_cash, led.ledger_id, fin.final_budget_name
  FROM reservation_item i JOIN r ON i.reservation_id = r.id
  LEFT JOIN b ON b.bank_id = i.bank_row_id
  LEFT JOIN led ON TRUE LEFT JOIN fin ON TRUE),
legs AS (SELECT base.*, l.leg, l.flag FROM base CROSS JOIN (VALUES ('ENC', 'E'), ('BG', 'B')) l(leg, flag)),
n AS (
  SELECT legs.*, row_number() OVER (PARTITION BY reservation_id, leg
                                    ORDER BY id, ledger_id NULLS LAST, final_budget_name NULLS LAST) AS line_number
  FROM legs)
SELECT
  concat(leg, '_CARRY_FORWARD_', hy, '_', xfer, '_',
         strftime(COALESCE(transfer_date, TIMESTAMP '2026-04-22 00:00:00'), '%y%m%d%H%M%S')) AS web_batch_no,
  'Web Budget' AS user_je_source_name,
  concat('เงินกันเหลื่อมปี ', hy, ' ', xfer) AS reference4,
  concat('เงินกันเหลื่อมปี ', hy, ' ', xfer) AS reference5,
  ledger_id,
  CASE WHEN leg = 'ENC' THEN 'Web Encumbrance' ELSE 'Budget - เงินกัน' END AS user_je_category_name,
  strftime(transfer_date, '%Y-%m-%d') AS transfer_date,
  concat(CAST(hy - 543 AS VARCHAR), '-OCT-01') AS default_effective_date,
  flag AS actual_flag,
  CASE WHEN leg = 'BG' THEN final_budget_name END AS budget_encumbrance_name,
  'THB' AS currency_code, CAST(NULL AS VARCHAR) AS attribute3, xfer AS attribute4,
  CAST(line_number AS INTEGER) AS line_number,
  department_id AS segment1, cost_center_id AS segment2, CAST(hy % 100 AS INTEGER) AS segment3,
  COALESCE(source_id, t[4]) AS segment4, COALESCE(t[5], '00000') AS segment5, COALESCE(t[6], '00000') AS segment6,
  t[7] AS segment7, t[8] AS segment8, COALESCE(t[9], '00000000000000000000') AS segment9,
  t[10] AS segment10, t[11] AS segment11, COALESCE(t[12], '00') AS segment12, COALESCE(t[13], '000') AS segment13,
  balance_amount AS entered_dr, balance_amount AS accounted_dr,
  CAST(NULL AS DECIMAL(18,2)) AS entered_cr, CAST(NULL AS DECIMAL(18,2)) AS accounted_cr,
  concat(leg, '_CARRY_FORWARD_', hy, '_', xfer, '_',
         strftime(COALESCE(transfer_date, TIMESTAMP '2026-04-22 00:00:00'), '%y%m%d%H%M%S')) AS reference1,
  created_by, updated_by AS last_updated_by, created_on AS creation_date, updated_on AS last_update_date,
  description AS reference10, xfer AS transferno,
  CASE WHEN leg = 'ENC' THEN receiver_cash END AS receipient_account,
  CASE WHEN leg = 'BG' THEN giver_cash END AS sender_account,
  'I' AS type, 'CARRYPRPO' AS transfertype
FROM n
