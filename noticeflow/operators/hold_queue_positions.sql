SELECT id AS hold_id, patron_record_id, record_id,
       row_number() OVER (PARTITION BY record_id ORDER BY placed_gmt, id) AS queue_position,
       count(*) OVER (PARTITION BY record_id) AS queue_length
FROM holds
WHERE status = '0' AND NOT is_frozen
  AND (expires_gmt IS NULL OR expires_gmt > TIMESTAMP '2024-02-01 12:00:00')
