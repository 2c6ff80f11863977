-- Rows read, loaded and quarantined (identifier missing) per circulation table.
SELECT table_name, rows_read, rows_read - rows_quarantined AS rows_loaded, rows_quarantined
FROM (
    SELECT 'checkout' AS table_name, count(*) AS rows_read,
           count(*) FILTER (WHERE id IS NULL) AS rows_quarantined FROM checkout
    UNION ALL SELECT 'holds', count(*), count(*) FILTER (WHERE id IS NULL) FROM holds
    UNION ALL SELECT 'patron_record', count(*), count(*) FILTER (WHERE id IS NULL) FROM patron_record
    UNION ALL SELECT 'patron_view', count(*), count(*) FILTER (WHERE id IS NULL) FROM patron_view
    UNION ALL SELECT 'patron_record_phone', count(*),
                     count(*) FILTER (WHERE patron_record_id IS NULL) FROM patron_record_phone
    UNION ALL SELECT 'record_metadata', count(*), count(*) FILTER (WHERE id IS NULL)
              FROM record_metadata
    UNION ALL SELECT 'item_record', count(*), count(*) FILTER (WHERE id IS NULL) FROM item_record
    UNION ALL SELECT 'item_record_property', count(*),
                     count(*) FILTER (WHERE item_record_id IS NULL) FROM item_record_property
    UNION ALL SELECT 'bib_record_item_record_link', count(*),
                     count(*) FILTER (WHERE item_record_id IS NULL OR bib_record_id IS NULL)
              FROM bib_record_item_record_link
    UNION ALL SELECT 'subfield', count(*), count(*) FILTER (WHERE record_id IS NULL) FROM subfield
    UNION ALL SELECT 'varfield', count(*), count(*) FILTER (WHERE record_id IS NULL) FROM varfield
    UNION ALL SELECT 'varfield_view', count(*), count(*) FILTER (WHERE record_num IS NULL)
              FROM varfield_view
) AS counts
