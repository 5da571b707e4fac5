-- Items whose account code is not exactly 13 non-empty dot-separated tokens.
WITH t AS (
  SELECT id, account_code AS c,
         CAST(len(COALESCE(regexp_extract_all(NULLIF(account_code, ''), '[^.]+'), [])) AS INTEGER) AS n
  FROM reservation_item)
SELECT id, n AS token_count,
       CASE WHEN c IS NULL OR trim(c) = '' THEN 'missing'
            WHEN c LIKE '%..%' OR c LIKE '.%' OR c LIKE '%.' THEN 'empty_token'
            ELSE 'count' END AS rule
FROM t WHERE c IS NULL OR trim(c) = '' OR c LIKE '%..%' OR c LIKE '.%' OR c LIKE '%.' OR n <> 13
