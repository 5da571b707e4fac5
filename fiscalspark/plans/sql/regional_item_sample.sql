-- The first five items (by id) of region-P headers that carry an account code.
SELECT i.id, i.reservation_id, i.account_code, NULLIF(i.description, '') AS description
FROM reservation_item i JOIN reservation r ON r.id = i.reservation_id
WHERE r.region = 'P' AND NULLIF(i.account_code, '') IS NOT NULL
ORDER BY i.id LIMIT 5
