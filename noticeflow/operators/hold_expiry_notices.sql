-- Waiting, unfrozen holds expiring within seven days of 2024-02-01 (UTC dates), one row per hold.
SELECT h.id AS hold_id, 'p' || CAST(rmp.record_num AS VARCHAR) || 'a' AS patron_no,
       CASE WHEN EXISTS (SELECT 1 FROM item_record AS i WHERE i.id = h.record_id) THEN 'item'
            WHEN EXISTS (SELECT 1 FROM record_metadata AS b
                         WHERE b.id = h.record_id AND b.record_type_code = 'b') THEN 'bib'
            ELSE 'unknown' END AS level,
       strftime(CAST(h.expires_gmt AS DATE), '%m-%d-%Y') AS expires_date,
       CAST(CAST(h.expires_gmt AS DATE) - DATE '2024-02-01' AS INTEGER) AS days_left,
       h.pickup_location_code AS pickup_location
FROM holds AS h
JOIN record_metadata AS rmp ON rmp.id = h.patron_record_id AND rmp.record_type_code = 'p'
WHERE h.status = '0' AND NOT h.is_frozen
  AND CAST(h.expires_gmt AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'
