-- Premium by accounting month and the later close that first took it in; a month closes at noon on the first of the next.
WITH stacked AS (
    SELECT accounting_date, created_at, value AS written, 0 AS earned FROM premium_activities
    UNION ALL
    SELECT accounting_date, created_at, 0, value FROM daily_earned_premium
), closed AS (
    SELECT CAST(date_trunc('month', accounting_date) AS DATE) AS accounting_month, written, earned,
           CAST(CASE WHEN created_at < date_trunc('month', created_at) + INTERVAL 12 HOUR
                     THEN date_trunc('month', created_at) - INTERVAL 1 MONTH
                     ELSE date_trunc('month', created_at) END AS DATE) AS close_month
    FROM stacked
)
SELECT accounting_month, close_month,
       CAST(coalesce(sum(written), 0) AS DECIMAL(38, 6)) AS written_adjustment,
       CAST(coalesce(sum(earned), 0) AS DECIMAL(38, 6)) AS earned_adjustment, count(*) AS late_rows
FROM closed WHERE close_month > accounting_month GROUP BY 1, 2
