-- Patrons linked through shared phone numbers (compared by digits), by transitive closure of
-- the "share a number" relation; fine as a statement, quadratic in household size.
WITH RECURSIVE held AS (
    SELECT patron_record_id AS pid, regexp_replace(phone_number, '[^0-9]', '', 'g') AS d
    FROM patron_record_phone
    UNION ALL
    SELECT pv.id, regexp_replace(v.field_content, '[^0-9]', '', 'g')
    FROM varfield_view AS v
    JOIN patron_view AS pv ON pv.record_num = v.record_num
    WHERE v.record_type_code = 'p' AND v.varfield_type_code = 'o'
),
h AS (SELECT DISTINCT pid, d FROM held WHERE pid IS NOT NULL AND d IS NOT NULL AND d <> ''),
links AS (SELECT DISTINCT a.pid AS x, b.pid AS y FROM h AS a JOIN h AS b ON a.d = b.d),
reach(x, y) AS (
    SELECT x, y FROM links
    UNION
    SELECT r.x, l.y FROM reach AS r JOIN links AS l ON r.y = l.x
)
SELECT x AS patron_record_id, min(y) AS group_id, count(DISTINCT y) AS group_size
FROM reach
GROUP BY x
HAVING count(DISTINCT y) >= 2
