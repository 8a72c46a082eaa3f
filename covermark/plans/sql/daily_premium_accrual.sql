-- Daily accrual: one row per covered local day at annual over that day's year length.
WITH src AS (
    SELECT DISTINCT policy_version_id, premium_breakdown FROM policy_version_premiums
), arr AS (
    SELECT policy_version_id,
           CASE WHEN json_valid(premium_breakdown) THEN json_extract(premium_breakdown, '$.endorsements') END AS a
    FROM src
), elems AS (
    SELECT policy_version_id, a, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS i
    FROM arr WHERE json_type(a) = 'ARRAY'
), lines AS (
    SELECT policy_version_id, CAST(i AS INTEGER) AS position,
           json_extract_string(json_extract(a, '$[' || i || ']'), '$.type') AS endorsement_type,
           TRY_CAST(trim(json_extract_string(json_extract(a, '$[' || i || ']'), '$.value')) AS DECIMAL(38, 6)) AS value,
           TRY_CAST(trim(json_extract_string(json_extract(a, '$[' || i || ']'), '$.calc_index')) AS INTEGER) AS calc_index
    FROM elems
), latest AS (
    SELECT policy_version_id, endorsement_type, calc_index, value AS annual_premium FROM lines WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_version_id, endorsement_type
                               ORDER BY calc_index DESC NULLS FIRST, position DESC, value DESC) = 1
)
, joined AS (
    SELECT l.policy_version_id, l.endorsement_type, l.annual_premium, v.policy_id, v.start_date,
           coalesce(v.end_date, p.renewal_date, TIMESTAMP '2025-01-01 00:00:00') AS vto, z.timezone,
           CAST(timezone(z.timezone, timezone('UTC', v.start_date)) AS DATE) AS start_local
    FROM latest l
    JOIN policy_versions v ON v.id = l.policy_version_id
    JOIN policies p ON p.id = v.policy_id
    JOIN timezones z ON z.state_code = v.state
), per_day AS (
    SELECT * FROM joined
    QUALIFY row_number() OVER (PARTITION BY policy_id, endorsement_type, start_local ORDER BY policy_version_id DESC) = 1
), days AS (
    SELECT policy_id, policy_version_id, endorsement_type, annual_premium,
           CAST(unnest(generate_series(start_local,
                CAST(timezone(timezone, timezone('UTC', vto)) AS DATE) - 1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM per_day
    WHERE CAST(timezone(timezone, timezone('UTC', vto)) AS DATE) > start_local
)
SELECT policy_id, policy_version_id, endorsement_type, day,
       CAST(annual_premium AS DOUBLE) / CASE WHEN (year(day) % 4 = 0 AND year(day) % 100 <> 0) OR year(day) % 400 = 0 THEN 366 ELSE 365 END AS daily_premium
FROM days
