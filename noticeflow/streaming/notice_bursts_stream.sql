-- Three or more notices to one patron, each sent less than six hours after the one before it.
WITH marked AS (
  SELECT patron_record_id, sent_gmt,
         coalesce(sent_gmt >= lag(sent_gmt) OVER w + INTERVAL 6 HOUR, TRUE) AS begins
  FROM sent_notices WINDOW w AS (PARTITION BY patron_record_id ORDER BY sent_gmt, id)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY patron_record_id ORDER BY sent_gmt
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM marked
)
SELECT patron_record_id, min(sent_gmt) AS first_sent_gmt, max(sent_gmt) AS last_sent_gmt, count(*) AS notices
FROM numbered GROUP BY patron_record_id, burst HAVING count(*) >= 3
