-- The twenty linked bibs with most holds on the bib or its linked items.
WITH bibs AS (SELECT DISTINCT bib_record_id FROM bib_record_item_record_link),
pairs AS (SELECT DISTINCT bib_record_id, item_record_id FROM bib_record_item_record_link),
totals AS (
    SELECT b.bib_record_id,
           (SELECT count(*) FROM holds AS h WHERE h.record_id = b.bib_record_id)
           + (SELECT count(*) FROM pairs AS p JOIN holds AS h ON h.record_id = p.item_record_id
              WHERE p.bib_record_id = b.bib_record_id) AS holds
    FROM bibs AS b
)
SELECT CAST(row_number() OVER (ORDER BY t.holds DESC, t.bib_record_id) AS INTEGER) AS rank,
       t.bib_record_id, 'b' || CAST(m.record_num AS VARCHAR) || 'a' AS bib_no, t.holds
FROM totals AS t
LEFT JOIN record_metadata AS m ON m.id = t.bib_record_id AND m.record_type_code = 'b'
ORDER BY rank
LIMIT 20
