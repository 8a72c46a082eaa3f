-- Monthly written, earned and unearned premium per policy.
WITH w AS (
    SELECT policy_id, CAST(date_trunc('month', accounting_date) AS DATE) AS month, sum(value) AS v
    FROM premium_activities GROUP BY 1, 2
), e AS (
    SELECT policy_id, CAST(date_trunc('month', accounting_date) AS DATE) AS month, sum(value) AS v
    FROM daily_earned_premium GROUP BY 1, 2
), j AS (
    SELECT coalesce(w.policy_id, e.policy_id) AS policy_id, coalesce(w.month, e.month) AS month,
           coalesce(w.v, 0) AS wv, coalesce(e.v, 0) AS ev
    FROM w FULL OUTER JOIN e ON w.policy_id = e.policy_id AND w.month = e.month
)
SELECT j.policy_id, p.encrypted_id AS public_id, j.month,
       CAST(wv AS DECIMAL(38, 6)) AS monthly_written, CAST(ev AS DECIMAL(38, 6)) AS monthly_earned,
       CAST(wv - ev AS DECIMAL(38, 6)) AS monthly_unearned
FROM j LEFT JOIN policies p ON p.id = j.policy_id
