-- Holds per status and target level.
SELECT h.status,
       CASE WHEN EXISTS (SELECT 1 FROM item_record AS i WHERE i.id = h.record_id) THEN 'item'
            WHEN EXISTS (SELECT 1 FROM record_metadata AS m
                         WHERE m.id = h.record_id AND m.record_type_code = 'b') THEN 'bib'
            ELSE 'unknown' END AS level,
       count(*) AS holds, count(DISTINCT h.patron_record_id) AS patrons,
       count(*) FILTER (WHERE h.is_frozen) AS frozen
FROM holds AS h
GROUP BY 1, 2
