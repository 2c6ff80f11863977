-- Records of the text-message and voice-call files for run date 020124.
WITH sms AS (
    SELECT m.field_content AS phone_number, card.barcode
    FROM patron_view AS card
    JOIN varfield_view AS m ON m.record_num = card.record_num
         AND m.record_type_code = 'p' AND m.varfield_type_code = 'o'
    JOIN varfield_view AS pref ON pref.record_num = card.record_num
         AND pref.varfield_type_code = 'e' AND pref.field_content IN ('t', 'T')
),
voice AS (
    SELECT ph.phone_number, card.barcode
    FROM patron_view AS card
    JOIN patron_record_phone AS ph ON ph.patron_record_id = card.id
         AND ph.patron_record_phone_type_id = 1
    JOIN varfield_view AS pref ON pref.record_num = card.record_num
         AND pref.record_type_code = 'p' AND pref.varfield_type_code = 'e'
         AND pref.field_content IN ('p', 'P')
    WHERE card.barcode IS NOT NULL
)
SELECT 'text_patrons' AS destination, 'sms020124.txt' AS file, true AS is_header, 'phone|barcode' AS line
UNION ALL
SELECT 'text_patrons', 'sms020124.txt', false, concat_ws('|', coalesce(CAST(phone_number AS VARCHAR), ''), coalesce(CAST(barcode AS VARCHAR), '')) FROM sms
UNION ALL
SELECT 'voice_patrons' AS destination, 'voice020124.txt' AS file, true AS is_header, 'phone|barcode' AS line
UNION ALL
SELECT 'voice_patrons', 'voice020124.txt', false, concat_ws('|', coalesce(CAST(phone_number AS VARCHAR), ''), coalesce(CAST(barcode AS VARCHAR), '')) FROM voice
