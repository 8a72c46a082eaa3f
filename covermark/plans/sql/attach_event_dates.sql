-- Every cancel date beside every update date of each version's policy, over a relation policy_events.
WITH cancels AS (
    SELECT policy_id, event_date AS cancel_date FROM policy_events WHERE event_type = 'cancel'
), updates AS (
    SELECT policy_id, event_date AS update_date FROM policy_events WHERE event_type = 'update'
)
SELECT v.id AS policy_version_id, v.policy_id, c.cancel_date, u.update_date
FROM policy_versions v LEFT JOIN cancels c ON c.policy_id = v.policy_id LEFT JOIN updates u ON u.policy_id = v.policy_id
