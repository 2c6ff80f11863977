-- Voice-call contacts: primary phone of patrons with a barcode who chose calls.
WITH call_preference AS (
    SELECT record_num FROM varfield_view
    WHERE record_type_code = 'p' AND varfield_type_code = 'e' AND field_content IN ('p', 'P')
),
primary_phone AS (
    SELECT patron_record_id, phone_number FROM patron_record_phone
    WHERE patron_record_phone_type_id = 1
)
SELECT ph.phone_number, card.barcode
FROM patron_view AS card
JOIN primary_phone AS ph ON ph.patron_record_id = card.id
JOIN call_preference AS pref ON pref.record_num = card.record_num
WHERE card.barcode IS NOT NULL
ORDER BY card.barcode
