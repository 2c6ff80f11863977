-- Amount owed per patron, rounded to cents.
SELECT id, CAST(round(owed_amt, 2) AS DECIMAL(27, 2)) AS money_owed FROM patron_record
