-- Distinct codes among the first five items with a header and a code; the limit applies first.
SELECT DISTINCT account_code FROM (
  SELECT i.id, i.account_code FROM reservation_item i JOIN reservation r ON r.id = i.reservation_id
  WHERE NULLIF(i.account_code, '') IS NOT NULL ORDER BY i.id LIMIT 5)
