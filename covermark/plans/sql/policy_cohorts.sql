-- Audit cohort flags per policy as of 2025-01-01.
WITH act AS (
    SELECT DISTINCT policy_id FROM premium_activities
    WHERE activity = 'policy_cancelation' AND json_valid(metadata)
      AND lower(json_extract_string(metadata, '$.flat_cancel')) = 'true'
)
SELECT p.id AS policy_id,
       coalesce(p.status IS NOT NULL AND p.status <> 'canceled' AND p.effective_date < TIMESTAMP '2025-01-01 00:00:00', false) AS not_cancelled,
       coalesce(p.status = 'active', false) AS active,
       coalesce(p.status IN ('expired', 'canceled'), false) AS inactive,
       (p.flat_cancel IS NOT NULL AND p.flat_cancel <> 'FALSE') OR a.policy_id IS NOT NULL AS flat
FROM policies p LEFT JOIN act a ON a.policy_id = p.id
