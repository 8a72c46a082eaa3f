-- Monthly accrued endorsement premium per type and version state, over a relation named monthly.
SELECT m.endorsement_type, v.state, m.month, sum(m.monthly_written) AS written,
       count(DISTINCT m.policy_id) AS policies
FROM monthly m JOIN policy_versions v ON v.id = m.policy_version_id
GROUP BY 1, 2, 3
