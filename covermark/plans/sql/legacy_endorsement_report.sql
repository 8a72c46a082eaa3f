-- The old earthquake report beside the accrual, over a relation named monthly.
WITH old AS (
    SELECT policy_id, policy_version_id, CAST(date_trunc('month', month) AS DATE) AS month,
           CAST(coalesce(sum(endorsement_written_premium), 0) AS DECIMAL(38, 6)) AS legacy_written
    FROM old_endorsement_report GROUP BY 1, 2, 3
), new AS (
    SELECT policy_id, policy_version_id, CAST(date_trunc('month', first_day) AS DATE) AS month,
           CAST(sum(monthly_written) AS DOUBLE) AS accrued_written
    FROM monthly WHERE endorsement_type = 'earthquake' GROUP BY 1, 2, 3
)
SELECT policy_id, policy_version_id, month, legacy_written, accrued_written
FROM old FULL JOIN new USING (policy_id, policy_version_id, month)
