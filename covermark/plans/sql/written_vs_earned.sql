-- Written and earned premium per policy and accounting month, as known at
-- 12:00 on 2025-01-01 (the close of the 2025-01-15 as-of month).
WITH w AS (
    SELECT policy_id, CAST(year(accounting_date) AS VARCHAR) AS year, CAST(month(accounting_date) AS VARCHAR) AS month,
           sum(value) AS v
    FROM premium_activities
    WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-01-01 12:00:00'
    GROUP BY 1, 2, 3
), e AS (
    SELECT policy_id, CAST(year(accounting_date) AS VARCHAR) AS year, CAST(month(accounting_date) AS VARCHAR) AS month,
           sum(value) AS v
    FROM daily_earned_premium
    WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-01-01 12:00:00'
    GROUP BY 1, 2, 3
)
SELECT coalesce(w.policy_id, e.policy_id) AS policy_id, coalesce(w.year, e.year) AS year,
       coalesce(w.month, e.month) AS month,
       CAST(coalesce(w.v, 0) AS DECIMAL(38, 6)) AS written_premium,
       CAST(coalesce(e.v, 0) AS DECIMAL(38, 6)) AS earned_premium
FROM w FULL OUTER JOIN e ON w.policy_id = e.policy_id AND w.year = e.year AND w.month = e.month
