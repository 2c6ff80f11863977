-- Text-message contacts; the preference row's record type is not tested.
WITH mobile AS (
    SELECT record_num, field_content AS phone_number FROM varfield_view
    WHERE record_type_code = 'p' AND varfield_type_code = 'o'
),
text_preference AS (
    -- exactly 't' or 'T'; any record type with the number counts
    SELECT record_num FROM varfield_view
    WHERE varfield_type_code = 'e' AND field_content IN ('t', 'T')
),
contacts AS (
    SELECT m.phone_number, card.barcode
    FROM patron_view AS card
    JOIN mobile AS m ON m.record_num = card.record_num
    JOIN text_preference AS pref ON pref.record_num = card.record_num
)
SELECT * FROM contacts ORDER BY barcode NULLS LAST
