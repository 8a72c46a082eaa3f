-- Activity history of suspect policies (repeated version and type rows in the event-tagged fact),
-- over a relation named tagged.
WITH suspects AS (
    SELECT DISTINCT policy_id FROM tagged
    GROUP BY policy_id, policy_version_id, endorsement_type HAVING count(*) > 1
)
SELECT a.policy_id,
       CAST(row_number() OVER (PARTITION BY a.policy_id ORDER BY a.activity_date, a.created_at NULLS LAST, a.id)
            AS INTEGER) AS seq,
       a.id, a.activity, CAST(a.value AS DECIMAL(38, 6)) AS value, a.activity_date, a.effective_date,
       a.accounting_date, a.created_at
FROM premium_activities a JOIN suspects s ON s.policy_id = a.policy_id
