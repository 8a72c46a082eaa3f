-- The version in force at each loss, over a relation loss_ledger.
WITH lost AS (
    SELECT c.id AS claim_id, c.public_id AS claim_public_id, c.incident_date,
           (SELECT max(p.id) FROM policies p WHERE p.encrypted_id = c.policy_public_id) AS policy_id
    FROM claims c WHERE c.test IS NOT TRUE
), periods AS (
    SELECT v.id, v.policy_id, v.start_date, coalesce(v.end_date, p.renewal_date, TIMESTAMP '9999-12-31') AS end_date
    FROM policy_versions v LEFT JOIN policies p ON p.id = v.policy_id
), in_force AS (
    SELECT l.claim_id, max(v.id) AS version FROM lost l JOIN periods v
        ON v.policy_id = l.policy_id AND l.incident_date >= v.start_date AND l.incident_date < v.end_date
    GROUP BY 1
), begun AS (
    SELECT policy_id, min(start_date) AS first_start FROM policy_versions GROUP BY 1
), cost AS (
    SELECT claim_internal_id, sum(losses_incurred_direct + lae_incurred_direct) AS incurred FROM loss_ledger GROUP BY 1
)
SELECT l.claim_id, l.claim_public_id, l.policy_id, f.version AS policy_version_id,
       CASE WHEN f.version IS NOT NULL THEN 'in force' WHEN l.policy_id IS NULL THEN 'unknown policy'
            WHEN b.first_start <= l.incident_date THEN 'lapsed' ELSE 'not started' END AS cover,
       CAST(coalesce(c.incurred, 0) AS DECIMAL(38, 6)) AS incurred
FROM lost l LEFT JOIN in_force f USING (claim_id) LEFT JOIN begun b ON b.policy_id = l.policy_id
LEFT JOIN cost c ON c.claim_internal_id = l.claim_id
