-- Waiting holds against linked copies, per linked bib with a waiting hold.
WITH pairs AS (SELECT DISTINCT bib_record_id, item_record_id FROM bib_record_item_record_link),
per_bib AS (
    SELECT p.bib_record_id, count(*) AS copies,
           (SELECT count(*) FROM holds AS h WHERE h.record_id = p.bib_record_id AND h.status = '0')
               AS bib_holds,
           sum((SELECT count(*) FROM holds AS h WHERE h.record_id = p.item_record_id
                AND h.status = '0')) AS item_holds
    FROM pairs AS p
    GROUP BY p.bib_record_id
)
SELECT bib_record_id, bib_holds, CAST(item_holds AS BIGINT) AS item_holds, copies,
       CAST((bib_holds + item_holds) / copies AS DOUBLE) AS holds_per_copy
FROM per_bib
WHERE bib_holds + item_holds > 0
