-- Holds placed per UTC day and pickup location (exact text, NULL its own group).
SELECT CAST(placed_gmt AS DATE) AS placed_date, pickup_location_code, count(*) AS placed,
       count(*) FILTER (WHERE is_frozen) AS frozen
FROM holds
WHERE placed_gmt IS NOT NULL
GROUP BY 1, 2
