-- Pairs of bibs that three or more patrons have on loan, more often than chance.
WITH held AS (
  SELECT DISTINCT c.patron_record_id AS patron, l.bib_record_id AS bib
  FROM checkout AS c
  JOIN bib_record_item_record_link AS l ON l.item_record_id = c.item_record_id AND l.bibs_display_order = 0
), holders AS (SELECT bib, count(*) AS n FROM held GROUP BY bib),
pairs AS (
  SELECT x.bib AS bib_a, y.bib AS bib_b, count(*) AS patrons
  FROM held AS x JOIN held AS y ON x.patron = y.patron AND x.bib < y.bib
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT bib_a, bib_b, patrons,
       CAST(patrons AS DOUBLE) * (SELECT count(DISTINCT patron) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN holders AS a ON a.bib = bib_a JOIN holders AS b ON b.bib = bib_b
WHERE patrons * (SELECT count(DISTINCT patron) FROM held) > a.n * b.n
