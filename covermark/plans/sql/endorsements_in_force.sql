-- Endorsement cover at each month end of 2021 to 2024, over a relation latest (the current calculations).
WITH months AS (
    SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS t
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS s(m)
), current_versions AS (
    SELECT month, v.policy_id, max(v.id) AS id
    FROM policy_versions v JOIN policies p ON p.id = v.policy_id AND p.test IS DISTINCT FROM 1 AND p.status IS DISTINCT FROM 'pending'
    JOIN months ON v.start_date <= t AND t < coalesce(v.end_date, p.renewal_date, TIMESTAMP '2099-01-01')
    GROUP BY 1, 2
), placed AS (
    SELECT c.*, upper(trim(v.state)) AS state FROM current_versions c JOIN policy_versions v ON v.id = c.id
), totals AS (
    SELECT month, state, count(*) AS policies_in_force FROM placed GROUP BY 1, 2
), covered AS (
    SELECT month, state, lower(trim(endorsement_type)) AS endorsement_type, count(DISTINCT policy_id) AS policies,
           CAST(sum(annual_premium) AS DECIMAL(38, 6)) AS annual_premium
    FROM placed JOIN latest ON latest.policy_version_id = placed.id GROUP BY 1, 2, 3
)
SELECT c.month, c.state, c.endorsement_type, c.policies, c.annual_premium, t.policies_in_force,
       c.policies / t.policies_in_force AS take_up
FROM covered c JOIN totals t ON t.month = c.month AND t.state IS NOT DISTINCT FROM c.state
