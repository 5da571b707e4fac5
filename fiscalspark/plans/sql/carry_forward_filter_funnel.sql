-- Regional items surviving each header filter, by header region (items without a header apart).
WITH j AS (
  SELECT r.region, r.id IS NOT NULL AS has_header, r.interface_round IS NOT NULL AS with_round
  FROM reservation_item i LEFT JOIN reservation r ON r.id = i.reservation_id)
SELECT NULLIF(region, '') AS region, has_header, COUNT(*) AS items,
       COUNT(CASE WHEN with_round THEN 1 END) AS with_round,
       CASE WHEN NULLIF(region, '') = 'P' THEN 2 * COUNT(*) ELSE 0 END AS journal_rows,
       CASE WHEN NULLIF(region, '') = 'P' THEN 2 * COUNT(CASE WHEN with_round THEN 1 END) ELSE 0 END
         AS journal_rows_with_round
FROM j GROUP BY 1, 2
