-- Policies cancelled from inception, by flag or by a flat cancellation activity.
WITH act AS (
    SELECT DISTINCT policy_id FROM premium_activities
    WHERE activity = 'policy_cancelation' AND json_valid(metadata)
      AND lower(json_extract_string(metadata, '$.flat_cancel')) = 'true'
)
SELECT p.id AS policy_id, (p.flat_cancel IS NOT NULL AND p.flat_cancel <> 'FALSE') AS by_flag,
       a.policy_id IS NOT NULL AS by_activity
FROM policies p LEFT JOIN act a ON a.policy_id = p.id
WHERE (p.flat_cancel IS NOT NULL AND p.flat_cancel <> 'FALSE') OR a.policy_id IS NOT NULL
