-- Policies with new business and none of the seven change activities.
SELECT DISTINCT policy_id FROM premium_activities WHERE activity = 'new_business'
EXCEPT
SELECT policy_id FROM premium_activities
WHERE activity IN ('policy_update_effective_date', 'policy_cancelation', 'policy_update', 'data_correction',
                   'renewal', 'policy_reinstate', 'policy_premium_adjustment')
