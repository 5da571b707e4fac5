-- One row per movement id.
SELECT DISTINCT ON (movement_id) movement_id, doc_id, doc_kind, NULLIF(status, '') AS status, amount, created_on
FROM fund_movement
