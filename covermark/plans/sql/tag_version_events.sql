-- Each version with the event that opened or closed it; unmatched versions are updates.
WITH ev AS (
SELECT DISTINCT a.policy_id,
       CAST(timezone(z.timezone, timezone('UTC', a.effective_date)) AS DATE) AS event_date,
       CASE a.activity WHEN 'policy_cancelation' THEN 'cancel' WHEN 'new_business' THEN 'new_business'
            WHEN 'renewal' THEN 'new_business' WHEN 'policy_update' THEN 'update'
            WHEN 'policy_reinstate' THEN 'reinstate' END AS event_type
FROM premium_activities a
JOIN policies p ON p.id = a.policy_id
JOIN timezones z ON z.state_code = p.state
WHERE a.activity IN ('policy_cancelation', 'new_business', 'renewal', 'policy_update', 'policy_reinstate')
), m AS (
    SELECT v.id AS policy_version_id, v.policy_id, e.event_type, e.event_date
    FROM policy_versions v JOIN ev e ON e.policy_id = v.policy_id
     AND ((e.event_type = 'cancel' AND e.event_date = CAST(v.end_date AS DATE))
       OR (e.event_type <> 'cancel' AND e.event_date = CAST(v.start_date AS DATE)))
)
SELECT * FROM m
UNION ALL
SELECT v.id, v.policy_id, 'update', CAST(NULL AS DATE) FROM policy_versions v
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.policy_version_id = v.id)
