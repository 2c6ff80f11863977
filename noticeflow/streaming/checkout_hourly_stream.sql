-- Checkouts and distinct borrowers per UTC hour of checkout time, late rows included.
SELECT date_trunc('hour', checkout_gmt) AS window_start, count(*) AS checkouts,
       count(DISTINCT patron_record_id) AS patrons
FROM checkout
WHERE checkout_gmt IS NOT NULL
GROUP BY 1
