-- Endorsement lines: one row per element of each distinct breakdown's array.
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
SELECT * FROM lines
