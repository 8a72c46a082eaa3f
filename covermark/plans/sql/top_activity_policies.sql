-- The twenty policies with the most activity rows, ties to the smaller id.
SELECT CAST(row_number() OVER (ORDER BY n DESC, policy_id) AS INTEGER) AS rank, policy_id, n AS rows
FROM (SELECT policy_id, count(*) AS n FROM premium_activities GROUP BY policy_id)
ORDER BY n DESC, policy_id LIMIT 20
