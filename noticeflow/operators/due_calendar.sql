-- Loans and borrowers due on each of the fifteen local days from 2024-02-01.
SELECT CAST(due_gmt AS DATE) AS due_date, count(*) AS loans,
       count(DISTINCT patron_record_id) AS patrons
FROM checkout
WHERE CAST(due_gmt AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-15'
GROUP BY 1
