-- Item records unchanged for more than an hour before 2024-02-01 12:00 UTC.
SELECT id, strftime(CAST(record_last_updated_gmt AS DATE), '%m-%d-%Y') AS last_update
FROM record_metadata
WHERE record_type_code = 'i'
  AND record_last_updated_gmt < TIMESTAMP '2024-02-01 12:00:00' - INTERVAL 1 HOUR
