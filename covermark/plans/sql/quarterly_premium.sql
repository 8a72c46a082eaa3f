-- Monthly written and earned premium with quarter totals, without pending or test policies.
WITH m AS (
    SELECT * FROM (
        WITH w AS (
            SELECT policy_id, year(accounting_date) AS y, month(accounting_date) AS mo, sum(value) AS v
            FROM premium_activities
            WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-01-01 12:00:00' GROUP BY 1, 2, 3
        ), e AS (
            SELECT policy_id, year(accounting_date) AS y, month(accounting_date) AS mo, sum(value) AS v
            FROM daily_earned_premium
            WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-01-01 12:00:00' GROUP BY 1, 2, 3
        )
        SELECT coalesce(w.policy_id, e.policy_id) AS policy_id, coalesce(w.y, e.y) AS y, coalesce(w.mo, e.mo) AS mo,
               CAST(coalesce(w.v, 0) AS DECIMAL(38, 6)) AS written_premium,
               CAST(coalesce(e.v, 0) AS DECIMAL(38, 6)) AS earned_premium
        FROM w FULL OUTER JOIN e ON w.policy_id = e.policy_id AND w.y = e.y AND w.mo = e.mo
    )
), j AS (
    SELECT m.policy_id, make_date(m.y, m.mo, 1) AS month_date,
           CAST(last_day(make_date(m.y, ((m.mo - 1) // 3) * 3 + 3, 1)) AS DATE) AS quarter,
           m.written_premium, m.earned_premium, p.country
    FROM m JOIN policies p ON p.id = m.policy_id
    WHERE p.status <> 'pending' AND p.test = 0
)
SELECT policy_id, month_date, quarter, written_premium, earned_premium,
       CAST(sum(written_premium) OVER (PARTITION BY policy_id, quarter) AS DECIMAL(38, 6)) AS quarterly_written,
       CAST(sum(earned_premium) OVER (PARTITION BY policy_id, quarter) AS DECIMAL(38, 6)) AS quarterly_earned,
       country
FROM j
