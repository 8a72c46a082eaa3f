-- Each version's end under the renewal, as-of, far-future and month-end rules.
SELECT v.id AS policy_version_id, v.policy_id,
       coalesce(v.end_date, p.renewal_date) AS end_renewal,
       coalesce(v.end_date, TIMESTAMP '2025-01-01 00:00:00') AS end_as_of,
       coalesce(v.end_date, TIMESTAMP '2099-01-01 00:00:00') AS end_far_future,
       CAST(last_day(CAST(coalesce(v.end_date, TIMESTAMP '2025-01-01 00:00:00') AS DATE)) AS TIMESTAMP) AS end_month_end
FROM policy_versions v LEFT JOIN policies p ON p.id = v.policy_id
