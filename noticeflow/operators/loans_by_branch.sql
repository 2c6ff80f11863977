-- Open and overdue loans per patron home library and item location at 2024-02-01 (UTC dates).
SELECT p.home_library_code, i.location_code, count(*) AS loans,
       count(*) FILTER (WHERE CAST(c.due_gmt AS DATE) < DATE '2024-02-01') AS overdue,
       count(DISTINCT c.patron_record_id) AS patrons
FROM checkout AS c
LEFT JOIN patron_record AS p ON p.id = c.patron_record_id
LEFT JOIN item_record AS i ON i.id = c.item_record_id
GROUP BY 1, 2
