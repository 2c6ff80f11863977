-- References that point at no record, per relation the feeds join on.
SELECT 'checkout.patron_record_id->patron_record.id' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patron_record AS t WHERE t.id = x.patron_record_id)) AS orphans
FROM checkout AS x
UNION ALL
SELECT 'checkout.item_record_id->item_record.id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM item_record AS t WHERE t.id = x.item_record_id))
FROM checkout AS x
UNION ALL
SELECT 'holds.patron_record_id->patron_record.id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patron_record AS t WHERE t.id = x.patron_record_id))
FROM holds AS x
UNION ALL
SELECT 'holds.record_id->item_record.id|bib', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM item_record AS t WHERE t.id = x.record_id)
                          AND NOT EXISTS (SELECT 1 FROM record_metadata AS t
                                          WHERE t.id = x.record_id AND t.record_type_code = 'b')
                          AND NOT EXISTS (SELECT 1 FROM bib_record_item_record_link AS t
                                          WHERE t.bib_record_id = x.record_id))
FROM holds AS x
UNION ALL
SELECT 'bib_record_item_record_link.item_record_id->item_record.id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM item_record AS t WHERE t.id = x.item_record_id))
FROM bib_record_item_record_link AS x
UNION ALL
SELECT 'bib_record_item_record_link.bib_record_id->record_metadata.id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM record_metadata AS t WHERE t.id = x.bib_record_id))
FROM bib_record_item_record_link AS x
UNION ALL
SELECT 'item_record.id->record_metadata.id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM record_metadata AS t WHERE t.id = x.id))
FROM item_record AS x
UNION ALL
SELECT 'patron_record_phone.patron_record_id->patron_record.id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patron_record AS t WHERE t.id = x.patron_record_id))
FROM patron_record_phone AS x
UNION ALL
SELECT 'varfield.record_id->record_metadata.id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM record_metadata AS t WHERE t.id = x.record_id))
FROM varfield AS x
