-- The activity log without the rows loaded between 03:00 and 04:00 on 2024-03-01.
SELECT id, policy_id, activity, CAST(value AS DECIMAL(38, 6)) AS value, created_at, idempotency_key
FROM premium_activities
WHERE NOT coalesce(created_at >= TIMESTAMP '2024-03-01 03:00:00' AND created_at < TIMESTAMP '2024-03-01 04:00:00', false)
