-- Annual premium prorated by the version's share of the policy term.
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
    SELECT v.policy_id, l.policy_version_id, l.endorsement_type, l.annual_premium,
           date_diff('day', CAST(v.start_date AS DATE), CAST(coalesce(v.end_date, p.renewal_date) AS DATE)) AS version_days,
           date_diff('day', CAST(p.effective_date AS DATE), CAST(p.renewal_date AS DATE)) AS term_days
    FROM latest l JOIN policy_versions v ON v.id = l.policy_version_id JOIN policies p ON p.id = v.policy_id
)
SELECT policy_id, policy_version_id, endorsement_type, CAST(version_days AS INTEGER) AS version_days,
       CAST(term_days AS INTEGER) AS term_days, annual_premium,
       CASE WHEN term_days IS NULL OR term_days = 0 OR version_days IS NULL THEN NULL
            ELSE CAST(sign(version_days * annual_premium * term_days)
                      * ((2 * abs(version_days * CAST(round(annual_premium * 1000000) AS HUGEINT)) + abs(term_days) * 100)
                         // (2 * abs(term_days) * 100)) AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) END AS prorated
FROM j
