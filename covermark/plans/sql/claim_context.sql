-- Claim context: non-test claims with their policy found by public id.
SELECT c.id AS claim_internal_id, c.public_id AS claim_public_id, c.status, c.policy_public_id AS policy,
       p.id AS policy_internal_id, p.effective_date AS policy_effective_date,
       c.incident_state AS state, c.incident_country AS country,
       c.incident_date AS time_of_loss, c.submitted_at AS report_time
FROM claims c LEFT JOIN policies p ON p.encrypted_id = c.policy_public_id
WHERE c.test IS NOT TRUE
