-- Status changes of lines whose document has no required-field error.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement),
bad AS (
  SELECT DISTINCT doc_id FROM m WHERE
    (doc_kind IN ('RECEIPT', 'RECEIPT_EXTRA') AND (doc_date IS NULL OR plan_id IS NULL OR quarter IS NULL))
 OR (doc_kind = 'TRANSFER' AND (COALESCE(trim(region), '') = '' OR COALESCE(trim(unit_code), '') = ''
      OR doc_date IS NULL OR giver_account_id IS NULL OR receiver_account_id IS NULL))
 OR (doc_kind = 'RETURN' AND (doc_date IS NULL OR COALESCE(trim(department_id), '') = ''
      OR COALESCE(trim(cost_center_id), '') = '' OR budget_year IS NULL OR COALESCE(trim(source_id), '') = ''
      OR COALESCE(trim(unit_code), '') = '' OR COALESCE(trim(description), '') = '')))
SELECT movement_id, doc_id, doc_kind, status AS old_status,
       CASE WHEN doc_kind IN ('RECEIPT', 'RECEIPT_EXTRA') THEN 'C' ELSE '80201' END AS new_status
FROM m
WHERE ((doc_kind IN ('RECEIPT', 'RECEIPT_EXTRA') AND status = 'R') OR (doc_kind IN ('TRANSFER', 'RETURN') AND status = '80101'))
  AND doc_id NOT IN (SELECT doc_id FROM bad)
