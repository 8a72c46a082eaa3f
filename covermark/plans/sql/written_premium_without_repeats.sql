-- Written premium per month as reported and with every booking counted once.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at NULLS LAST, id) AS n
    FROM premium_activities
)
SELECT CAST(date_trunc('month', accounting_date) AS DATE) AS month,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38, 6)) AS reported_written,
       CAST(coalesce(sum(value) FILTER (n = 1), 0) AS DECIMAL(38, 6)) AS clean_written,
       count(*) FILTER (n = 1) AS bookings, count(*) FILTER (n > 1) AS surplus_rows
FROM numbered GROUP BY 1
