-- Tokens (runs of non-dot characters) of each item's account code.
SELECT id, COALESCE(regexp_extract_all(NULLIF(account_code, ''), '[^.]+'), []) AS tokens,
       CAST(len(COALESCE(regexp_extract_all(NULLIF(account_code, ''), '[^.]+'), [])) AS INTEGER) AS token_count
FROM reservation_item
