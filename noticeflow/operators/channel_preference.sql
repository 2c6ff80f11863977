-- Notice channel named by each patron preference row.
SELECT record_num, CASE WHEN field_content IN ('t', 'T') THEN 'sms' ELSE 'voice' END AS channel
FROM varfield_view
WHERE record_type_code = 'p' AND varfield_type_code = 'e'
  AND field_content IN ('t', 'T', 'p', 'P')
