-- Distinct policy events dated by the local date of the activity's effective time.
SELECT DISTINCT a.policy_id,
       CAST(timezone(z.timezone, timezone('UTC', a.effective_date)) AS DATE) AS event_date,
       CASE a.activity WHEN 'policy_cancelation' THEN 'cancel' WHEN 'new_business' THEN 'new_business'
            WHEN 'renewal' THEN 'new_business' WHEN 'policy_update' THEN 'update'
            WHEN 'policy_reinstate' THEN 'reinstate' END AS event_type
FROM premium_activities a
JOIN policies p ON p.id = a.policy_id
JOIN timezones z ON z.state_code = p.state
WHERE a.activity IN ('policy_cancelation', 'new_business', 'renewal', 'policy_update', 'policy_reinstate')
