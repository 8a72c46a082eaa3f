-- Incremental written fact on its first run (empty target): ends as stored, first version valued.
WITH src AS (
    SELECT DISTINCT policy_version_id, premium_breakdown FROM policy_version_premiums
), arr AS (
    SELECT policy_version_id,
           CASE WHEN json_valid(premium_breakdown)
                THEN json_extract(premium_breakdown, '$.endorsements') END AS a
    FROM src
), elems AS (
    SELECT policy_version_id, a, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS i
    FROM arr WHERE json_type(a) = 'ARRAY'
), lines AS (
    SELECT policy_version_id, CAST(i AS INTEGER) AS position,
           json_extract(a, '$[' || i || ']') AS e
    FROM elems
), typed AS (
    SELECT policy_version_id, position,
           json_extract_string(e, '$.type') AS endorsement_type,
           TRY_CAST(trim(json_extract_string(e, '$.value')) AS DECIMAL(38, 6)) AS value,
           TRY_CAST(trim(json_extract_string(e, '$.calc_index')) AS INTEGER) AS calc_index
    FROM lines
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY policy_version_id, endorsement_type
            ORDER BY calc_index DESC NULLS FIRST, position DESC, value DESC) AS rn
        FROM typed WHERE value IS NOT NULL
    ) WHERE rn = 1
), joined AS (
    SELECT l.policy_version_id, l.endorsement_type, l.value AS annual,
           v.policy_id, v.start_date, v.end_date,
           p.encrypted_id, p.effective_date, p.renewal_date,
           CAST(timezone(z.timezone, timezone('UTC', v.start_date)) AS DATE) AS start_local
    FROM latest l
    JOIN policy_versions v ON v.id = l.policy_version_id
    JOIN policies p ON p.id = v.policy_id
    JOIN timezones z ON z.state_code = v.state
), per_day AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY policy_id, endorsement_type, start_local
            ORDER BY policy_version_id DESC) AS rn
        FROM joined
    ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY policy_version_id, endorsement_type NULLS FIRST) AS BIGINT) AS row_id,
       policy_id, encrypted_id AS encrypted_policy_id, policy_version_id, endorsement_type,
       start_date AS effective_date_from, end_date AS effective_date_to, 'USD' AS currency,
       CAST(annual AS DECIMAL(38, 6)) AS change_value,
       CASE WHEN dense_rank() OVER (PARTITION BY policy_id ORDER BY policy_version_id) = 1
            THEN CAST(annual AS DECIMAL(38, 6)) ELSE CAST(0 AS DECIMAL(38, 6)) END AS value,
       CAST(annual AS DECIMAL(38, 6)) AS annual,
       TIMESTAMP '2025-01-01 00:00:00' AS etl_version_from, CAST(NULL AS TIMESTAMP) AS etl_version_to
FROM per_day
