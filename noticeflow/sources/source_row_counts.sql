-- Rows of each circulation table.
SELECT 'checkout' AS table_name, count(*) AS row_count FROM checkout
UNION ALL SELECT 'holds', count(*) FROM holds
UNION ALL SELECT 'patron_record', count(*) FROM patron_record
UNION ALL SELECT 'patron_view', count(*) FROM patron_view
UNION ALL SELECT 'patron_record_phone', count(*) FROM patron_record_phone
UNION ALL SELECT 'record_metadata', count(*) FROM record_metadata
UNION ALL SELECT 'item_record', count(*) FROM item_record
UNION ALL SELECT 'item_record_property', count(*) FROM item_record_property
UNION ALL SELECT 'bib_record_item_record_link', count(*) FROM bib_record_item_record_link
UNION ALL SELECT 'subfield', count(*) FROM subfield
UNION ALL SELECT 'varfield', count(*) FROM varfield
UNION ALL SELECT 'varfield_view', count(*) FROM varfield_view
