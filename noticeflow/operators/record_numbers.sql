-- Public patron, item and bib numbers of each loan and linked bib.
SELECT c.id AS checkout_id, bil.bib_record_id,
       'p' || CAST(rmp.record_num AS VARCHAR) || 'a' AS patron_no,
       'i' || CAST(rmi.record_num AS VARCHAR) || 'a' AS item_no,
       'b' || CAST(rmb.record_num AS VARCHAR) || 'a' AS bib_no
FROM checkout AS c
JOIN record_metadata AS rmp ON rmp.id = c.patron_record_id AND rmp.record_type_code = 'p'
JOIN record_metadata AS rmi ON rmi.id = c.item_record_id AND rmi.record_type_code = 'i'
JOIN bib_record_item_record_link AS bil ON bil.item_record_id = c.item_record_id
LEFT JOIN record_metadata AS rmb ON rmb.id = bil.bib_record_id AND rmb.record_type_code = 'b'
