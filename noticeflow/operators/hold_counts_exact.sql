-- Per distinct (loan, linked bib): distinct waiting item holds and distinct bib holds.
WITH pairs AS (
    SELECT DISTINCT c.id AS checkout_id, c.item_record_id, bil.bib_record_id
    FROM checkout AS c
    JOIN bib_record_item_record_link AS bil ON bil.item_record_id = c.item_record_id
)
SELECT p.checkout_id, p.bib_record_id,
       nullif((SELECT count(DISTINCT h.id) FROM holds AS h
               WHERE h.record_id = p.item_record_id AND h.status = '0'), 0) AS item_holds,
       nullif((SELECT count(DISTINCT h.id) FROM holds AS h
               WHERE h.record_id = p.bib_record_id), 0) AS bib_holds
FROM pairs AS p
