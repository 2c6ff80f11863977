-- Each item with its primary bib (display order 0).
SELECT i.id AS item_record_id, bil.bib_record_id
FROM item_record AS i
JOIN bib_record_item_record_link AS bil ON bil.item_record_id = i.id AND bil.bibs_display_order = 0
