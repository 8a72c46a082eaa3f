-- Earned premium against incurred loss and LAE per cleaned state and month,
-- over the tables and a relation named loss_ledger.
WITH e AS (
    SELECT upper(trim(p.state)) AS state, CAST(date_trunc('month', d.accounting_date) AS DATE) AS month,
           sum(d.value) AS earned
    FROM daily_earned_premium d LEFT JOIN policies p ON p.id = d.policy_id
    GROUP BY 1, 2
), i AS (
    SELECT upper(trim(state_claim_occurred)) AS state, CAST(date_trunc('month', accounting_date) AS DATE) AS month,
           sum(losses_incurred_direct + lae_incurred_direct) AS incurred
    FROM loss_ledger GROUP BY 1, 2
)
SELECT coalesce(e.state, i.state) AS state, coalesce(e.month, i.month) AS month,
       CAST(coalesce(e.earned, 0) AS DECIMAL(38, 6)) AS earned,
       CAST(coalesce(i.incurred, 0) AS DECIMAL(38, 6)) AS incurred,
       CASE WHEN coalesce(e.earned, 0) = 0 THEN NULL
            ELSE CAST(coalesce(i.incurred, 0) AS DOUBLE) / CAST(e.earned AS DOUBLE) END AS loss_ratio
FROM e FULL OUTER JOIN i ON e.state IS NOT DISTINCT FROM i.state AND e.month = i.month
