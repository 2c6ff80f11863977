-- Local due date and days late of each loan, in America/Los_Angeles, as of 2024-02-01 12:00 UTC.
SELECT id AS checkout_id, item_record_id,
       strftime(CAST(timezone('America/Los_Angeles', due_gmt AT TIME ZONE 'UTC') AS DATE), '%m-%d-%Y')
           AS due_date,
       CAST(CAST(timezone('America/Los_Angeles', TIMESTAMP '2024-02-01 12:00:00' AT TIME ZONE 'UTC') AS DATE)
            - CAST(timezone('America/Los_Angeles', due_gmt AT TIME ZONE 'UTC') AS DATE) AS INTEGER)
           AS days_late
FROM checkout
