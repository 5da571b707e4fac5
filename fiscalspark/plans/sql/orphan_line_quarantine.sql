-- Lines the journals would drop: no header, or a bank row that does not exist.
SELECT 'reservation_category' AS source_table, id AS line_id, 'no_header' AS reason FROM reservation_category
WHERE reservation_id NOT IN (SELECT id FROM reservation)
UNION ALL
SELECT 'reservation_item', id, 'no_header' FROM reservation_item WHERE reservation_id NOT IN (SELECT id FROM reservation)
UNION ALL
SELECT 'reservation_item', id, 'no_bank_row' FROM reservation_item
WHERE bank_row_id IS NOT NULL AND bank_row_id NOT IN (SELECT id FROM reservation_bank)
