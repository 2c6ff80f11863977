-- Each item with every linked bib and the link's display order.
SELECT i.id AS item_record_id, bil.bib_record_id, bil.bibs_display_order
FROM item_record AS i
JOIN bib_record_item_record_link AS bil ON bil.item_record_id = i.id
