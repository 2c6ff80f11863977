-- Phone numbers, by digits, held by two or more patrons.
SELECT regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits,
       count(DISTINCT patron_record_id) AS patrons, count(*) AS rows
FROM patron_record_phone
WHERE regexp_replace(phone_number, '[^0-9]', '', 'g') <> ''
GROUP BY 1
HAVING count(DISTINCT patron_record_id) >= 2
