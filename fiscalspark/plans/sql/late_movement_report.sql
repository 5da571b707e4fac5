-- Lines created more than 30 days after their document date, with whole days late.
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM fund_movement)
SELECT movement_id, doc_id, doc_kind, doc_date, created_on,
       CAST(floor((epoch_us(created_on) - epoch_us(doc_date)) / 86400000000.0) AS INTEGER) AS days_late
FROM m WHERE doc_date IS NOT NULL AND epoch_us(created_on) - epoch_us(doc_date) > 30 * 86400000000
