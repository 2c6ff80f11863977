-- Each item with its property barcode as stored, if any.
SELECT i.id AS item_record_id, ip.barcode
FROM item_record AS i
LEFT JOIN item_record_property AS ip ON ip.item_record_id = i.id
