-- Local start and end per version in its state's zone, with day counts in both clocks.
WITH v AS (
    SELECT v.id AS policy_version_id, v.policy_id, v.state, z.timezone, v.start_date, v.end_date,
           timezone(z.timezone, timezone('UTC', v.start_date)) AS start_local,
           timezone(z.timezone, timezone('UTC', v.end_date)) AS end_local
    FROM policy_versions v JOIN timezones z ON z.state_code = v.state
)
SELECT policy_version_id, policy_id, state, timezone, CAST(start_local AS TIMESTAMP) AS start_local,
       CAST(end_local AS TIMESTAMP) AS end_local,
       CAST(date_diff('day', CAST(start_date AS DATE), CAST(end_date AS DATE)) AS INTEGER) AS days_utc,
       CAST(date_diff('day', CAST(start_local AS DATE), CAST(end_local AS DATE)) AS INTEGER) AS days_local
FROM v
