-- The twenty patron records with most open loans, and how many are overdue.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, patron_record_id) AS INTEGER) AS rank,
       patron_record_id, count(*) AS loans,
       count(*) FILTER (WHERE CAST(due_gmt AS DATE) < DATE '2024-02-01') AS overdue
FROM checkout
WHERE patron_record_id IS NOT NULL
GROUP BY patron_record_id
ORDER BY rank
LIMIT 20
