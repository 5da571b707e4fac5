SELECT b.round_no, b.batch_name, b.lot_id, l.id AS line_id, nullif(h.transfer_no, '') AS transfer_no,
  CASE WHEN f.id IS NULL THEN 'no_lot' WHEN l.id IS NULL THEN 'no_line' WHEN h.id IS NULL THEN 'no_header'
       WHEN h.transfer_no IS DISTINCT FROM b.round_no THEN 'other_transfer' ELSE 'matched' END AS outcome
FROM (SELECT DISTINCT round_no, batch_name, lot_id FROM batch_registry
      WHERE interface_type = 'O' AND (starts_with(batch_name, 'ENC') OR starts_with(batch_name, 'BG'))) b
LEFT JOIN fund_lot f ON f.id = b.lot_id
LEFT JOIN reservation_category l ON l.id = f.reservation_category_id
LEFT JOIN reservation h ON h.id = l.reservation_id
