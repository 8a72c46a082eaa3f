-- Written history on its first run: every staging row, the highest version per policy and type current.
WITH staging AS (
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
), closed AS (
    SELECT *, coalesce(end_date, renewal_date) AS vto,
           date_diff('day', CAST(effective_date AS DATE), CAST(renewal_date AS DATE)) AS lifetime
    FROM per_day
), sized AS (
    SELECT *, date_diff('day', CAST(start_date AS DATE), CAST(vto AS DATE)) AS days,
           CAST(round(annual * 1000000) AS HUGEINT) AS annual_micros
    FROM closed WHERE vto IS NOT NULL AND vto > start_date
)
SELECT
    CAST(row_number() OVER (ORDER BY policy_version_id, endorsement_type NULLS FIRST) AS BIGINT) AS row_id,
    policy_id,
    encrypted_id AS encrypted_policy_id,
    policy_version_id,
    endorsement_type,
    start_date AS version_effective_date_from,
    vto AS version_effective_date_to,
    'USD' AS currency,
    CAST(annual AS DECIMAL(38, 6)) AS annual_endorsement_premium,
    CAST(days AS INTEGER) AS version_num_of_days,
    CAST(lifetime AS INTEGER) AS policy_lifetime_in_days,
    effective_date AS policy_effective_date,
    renewal_date AS policy_renewal_date,
    CASE WHEN lifetime IS NULL OR lifetime = 0 THEN NULL
         ELSE CAST(
             sign(days * annual_micros * lifetime)
             * ((2 * abs(days * annual_micros) + abs(lifetime) * 100) // (2 * abs(lifetime) * 100))
             AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4))
    END AS endorsement_premium,
    TIMESTAMP '2025-01-01 00:00:00' AS etl_version_from,
    CAST(NULL AS TIMESTAMP) AS etl_version_to
FROM sized
)
SELECT policy_id, encrypted_policy_id, policy_version_id, endorsement_type, version_effective_date_from,
       version_effective_date_to, currency,
       CAST(CASE WHEN version_num_of_days = policy_lifetime_in_days THEN 0 ELSE endorsement_premium END
            AS DECIMAL(38, 6)) AS change_amount,
       CAST(annual_endorsement_premium - endorsement_premium AS DECIMAL(38, 6)) AS amount,
       annual_endorsement_premium AS annual,
       TIMESTAMP '2025-01-01 00:00:00' AS etl_version_from,
       CASE WHEN policy_version_id = max(policy_version_id) OVER (PARTITION BY policy_id, endorsement_type)
            THEN CAST(NULL AS TIMESTAMP) ELSE TIMESTAMP '2025-01-01 00:00:00' END AS etl_version_to,
       policy_version_id = max(policy_version_id) OVER (PARTITION BY policy_id, endorsement_type) AS etl_current_indicator
FROM staging
