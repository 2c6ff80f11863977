-- Item barcode attributes with every space removed.
SELECT record_id, replace(field_content, ' ', '') AS barcode
FROM varfield
WHERE varfield_type_code = 'b'
