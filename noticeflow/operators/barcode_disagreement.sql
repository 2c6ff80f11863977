-- Items whose attribute barcodes (spaces removed) and property barcodes differ as sets.
WITH v AS (
    SELECT record_id AS item_record_id,
           list_sort(list_distinct(list(replace(field_content, ' ', '')))) AS varfield_barcodes
    FROM varfield WHERE varfield_type_code = 'b' GROUP BY 1
),
r AS (
    SELECT item_record_id, list_sort(list_distinct(list(barcode))) AS property_barcodes
    FROM item_record_property GROUP BY 1
)
SELECT coalesce(v.item_record_id, r.item_record_id) AS item_record_id,
       coalesce(v.varfield_barcodes, CAST([] AS VARCHAR[])) AS varfield_barcodes,
       coalesce(r.property_barcodes, CAST([] AS VARCHAR[])) AS property_barcodes
FROM v FULL OUTER JOIN r ON v.item_record_id = r.item_record_id
WHERE coalesce(v.varfield_barcodes, CAST([] AS VARCHAR[]))
      <> coalesce(r.property_barcodes, CAST([] AS VARCHAR[]))
