-- Premium accounting audit, rounded profile: one query per rule, then a union,
-- as the audit worksheets are written. r4 rounds half up to four places.
WITH t AS (
    SELECT policy_id, sum(w) AS w, sum(e) AS e FROM (
        SELECT policy_id, coalesce(value, 0) AS w, 0 AS e FROM premium_activities
        UNION ALL
        SELECT policy_id, 0, coalesce(value, 0) FROM daily_earned_premium
    ) GROUP BY policy_id
), flat AS (
    SELECT id AS policy_id FROM policies WHERE flat_cancel IS NOT NULL AND flat_cancel <> 'FALSE'
    UNION
    SELECT policy_id FROM premium_activities
    WHERE activity = 'policy_cancelation' AND json_valid(metadata)
      AND lower(json_extract_string(metadata, '$.flat_cancel')) = 'true'
), r AS (
    SELECT t.policy_id, CAST(t.w AS DECIMAL(38, 6)) AS w, CAST(t.e AS DECIMAL(38, 6)) AS e,
           CAST(t.w - t.e AS DECIMAL(38, 6)) AS u,
           coalesce(p.status IS NOT NULL AND p.status <> 'canceled'
                    AND p.effective_date < TIMESTAMP '2025-01-01 00:00:00', false) AS nc,
           coalesce(p.status = 'active', false) AS act,
           coalesce(p.status IN ('expired', 'canceled'), false) AS inact,
           f.policy_id IS NOT NULL AS flat
    FROM t LEFT JOIN policies p ON p.id = t.policy_id LEFT JOIN flat f ON f.policy_id = t.policy_id
)
SELECT DISTINCT policy_id, err_type, sum_of_type FROM (
    SELECT policy_id, 'live_zero' AS err_type, w AS sum_of_type FROM r WHERE nc AND w = 0
    UNION ALL SELECT policy_id, 'live_zero', e FROM r WHERE nc AND e = 0
    UNION ALL SELECT policy_id, 'flat_cancel_nonzero', w FROM r WHERE flat AND round(w, 4) <> 0
    UNION ALL SELECT policy_id, 'flat_cancel_nonzero', e FROM r WHERE flat AND round(e, 4) <> 0
    UNION ALL SELECT policy_id, 'negative_unearned', u FROM r WHERE round(u, 4) < 0
    UNION ALL SELECT policy_id, 'negative_earned', e FROM r WHERE round(e, 4) < 0
    UNION ALL SELECT policy_id, 'negative_written', w FROM r WHERE round(w, 4) < 0
    UNION ALL SELECT policy_id, 'active_nonpositive', w FROM r WHERE act AND w <= 0
    UNION ALL SELECT policy_id, 'active_nonpositive', e FROM r WHERE act AND round(e, 4) <= 0
    UNION ALL SELECT policy_id, 'inactive_mismatch', w - e FROM r WHERE inact AND round(w - e, 4) <> 0
)
