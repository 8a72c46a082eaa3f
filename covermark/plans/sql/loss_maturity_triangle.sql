-- Loss maturity triangle over a relation named loss_ledger: paid and incurred per accident
-- month and maturity month, with running totals along maturity; entries without an
-- accounting date form their own cell outside the running totals.
WITH cells AS (
    SELECT CAST(date_trunc('month', CAST(time_of_loss AS DATE)) AS DATE) AS accident_month,
           CAST(date_diff('month', date_trunc('month', CAST(time_of_loss AS DATE)),
                          date_trunc('month', accounting_date)) AS INTEGER) AS maturity_month,
           CAST(sum(losses_paid_direct_net_of_salvage_subro) AS DECIMAL(38, 6)) AS paid,
           CAST(sum(losses_incurred_direct) AS DECIMAL(38, 6)) AS incurred,
           count(DISTINCT claim_public_id) AS claims
    FROM loss_ledger WHERE time_of_loss IS NOT NULL
    GROUP BY 1, 2
)
SELECT accident_month, maturity_month, paid, incurred, claims,
       CASE WHEN maturity_month IS NOT NULL THEN CAST(sum(paid) OVER (
           PARTITION BY accident_month ORDER BY maturity_month NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 6)) END AS cumulative_paid,
       CASE WHEN maturity_month IS NOT NULL THEN CAST(sum(incurred) OVER (
           PARTITION BY accident_month ORDER BY maturity_month NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 6)) END AS cumulative_incurred
FROM cells
