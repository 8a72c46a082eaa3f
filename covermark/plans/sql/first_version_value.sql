-- Value only on the policy's first surviving version (dense rank of version ids).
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
    SELECT v.policy_id, l.policy_version_id, l.endorsement_type, l.annual_premium,
           CAST(timezone(z.timezone, timezone('UTC', v.start_date)) AS DATE) AS start_date_local
    FROM latest l JOIN policy_versions v ON v.id = l.policy_version_id JOIN timezones z ON z.state_code = v.state
), per_day AS (
    SELECT * FROM joined
    QUALIFY row_number() OVER (PARTITION BY policy_id, start_date_local, endorsement_type ORDER BY policy_version_id DESC) = 1
)
SELECT policy_id, policy_version_id, endorsement_type,
       CAST(dense_rank() OVER (PARTITION BY policy_id ORDER BY policy_version_id) AS INTEGER) AS version_ordinal,
       annual_premium AS change_value,
       CASE WHEN dense_rank() OVER (PARTITION BY policy_id ORDER BY policy_version_id) = 1 THEN annual_premium
            ELSE CAST(0 AS DECIMAL(38, 6)) END AS value,
       annual_premium AS annual
FROM per_day
