-- Idempotency keys and activity ids on more than one row.
SELECT 'idempotency_key' AS kind, idempotency_key AS value, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM premium_activities GROUP BY idempotency_key HAVING count(*) > 1
UNION ALL
SELECT 'id', CAST(id AS VARCHAR), count(*), count(DISTINCT id)
FROM premium_activities GROUP BY id HAVING count(*) > 1
