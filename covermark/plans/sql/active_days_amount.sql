-- Premium over active days at annual/365 and annual/(start year length).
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
, j AS (
    SELECT v.policy_id, l.policy_version_id, l.endorsement_type, l.annual_premium, v.start_date,
           date_diff('day', CAST(v.start_date AS DATE), CAST(coalesce(v.end_date, p.renewal_date) AS DATE)) AS days
    FROM latest l JOIN policy_versions v ON v.id = l.policy_version_id JOIN policies p ON p.id = v.policy_id
    WHERE coalesce(v.end_date, p.renewal_date) IS NOT NULL
)
SELECT policy_id, policy_version_id, endorsement_type, CAST(days AS INTEGER) AS days,
       days * CAST(annual_premium AS DOUBLE) / 365.0 AS amount_365,
       days * CAST(annual_premium AS DOUBLE) / CASE WHEN (year(start_date) % 4 = 0 AND year(start_date) % 100 <> 0) OR year(start_date) % 400 = 0 THEN 366.0 ELSE 365.0 END AS amount_year
FROM j
