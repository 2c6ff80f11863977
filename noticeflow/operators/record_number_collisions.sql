-- Record numbers used by several record types.
SELECT m.record_num, array_to_string(list_sort(list_distinct(list(m.record_type_code))), '') AS type_codes,
       count(*) AS records,
       EXISTS (SELECT 1 FROM varfield_view AS v WHERE v.record_num = m.record_num
               AND v.record_type_code <> 'p' AND v.varfield_type_code = 'e'
               AND v.field_content IN ('t', 'T')) AS foreign_sms_preference
FROM record_metadata AS m
GROUP BY m.record_num
HAVING count(DISTINCT m.record_type_code) >= 2
