-- Event-tagged staging fact: versions without lines kept, UTC-date empty test, events by local date.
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
), vers AS (
    SELECT v.id AS policy_version_id, l.endorsement_type, l.value AS annual,
           v.policy_id, v.start_date, v.end_date,
           p.encrypted_id, p.effective_date, p.renewal_date, p.premium AS policy_premium,
           CAST(timezone(z.timezone, timezone('UTC', v.start_date)) AS DATE) AS start_local
    FROM policy_versions v
    LEFT JOIN latest l ON l.policy_version_id = v.id
    JOIN policies p ON p.id = v.policy_id
    JOIN timezones z ON z.state_code = v.state
), per_day AS (
    SELECT * FROM vers
    QUALIFY row_number() OVER (PARTITION BY policy_id, endorsement_type, start_local ORDER BY policy_version_id DESC) = 1
), sized AS (
    SELECT *, coalesce(end_date, renewal_date) AS vto,
           date_diff('day', CAST(effective_date AS DATE), CAST(renewal_date AS DATE)) AS lifetime,
           date_diff('day', CAST(start_date AS DATE), CAST(coalesce(end_date, renewal_date) AS DATE)) AS days,
           CAST(round(annual * 1000000) AS HUGEINT) AS annual_micros
    FROM per_day
    WHERE CAST(start_date AS DATE) < CAST(coalesce(end_date, renewal_date) AS DATE)
), fact AS (
    SELECT policy_id, encrypted_id AS encrypted_policy_id, policy_version_id, endorsement_type,
           start_date AS version_effective_date_from, vto AS version_effective_date_to, 'USD' AS currency,
           CAST(annual AS DECIMAL(38, 6)) AS annual_endorsement_premium,
           CAST(days AS INTEGER) AS version_num_of_days, CAST(lifetime AS INTEGER) AS policy_lifetime_in_days,
           CASE WHEN lifetime IS NULL OR lifetime = 0 OR annual IS NULL THEN NULL
                ELSE CAST(sign(days * annual_micros * lifetime)
                          * ((2 * abs(days * annual_micros) + abs(lifetime) * 100) // (2 * abs(lifetime) * 100))
                          AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) END AS endorsement_premium,
           CAST(policy_premium AS DECIMAL(38, 6)) AS policy_premium
    FROM sized
), ev AS (
    SELECT DISTINCT a.policy_id,
           CAST(timezone(z.timezone, timezone('UTC', a.effective_date)) AS DATE) AS event_date,
           CASE a.activity WHEN 'policy_cancelation' THEN 'cancel' WHEN 'new_business' THEN 'new_business'
                WHEN 'renewal' THEN 'new_business' WHEN 'policy_update' THEN 'update'
                WHEN 'policy_reinstate' THEN 'reinstate' END AS event_type
    FROM premium_activities a JOIN policies p ON p.id = a.policy_id JOIN timezones z ON z.state_code = p.state
    WHERE a.activity IN ('policy_cancelation', 'new_business', 'renewal', 'policy_update', 'policy_reinstate')
), tagged AS (
    SELECT f.*, e.event_type, e.event_date
    FROM fact f LEFT JOIN ev e ON e.policy_id = f.policy_id
     AND ((e.event_type = 'cancel' AND e.event_date = CAST(f.version_effective_date_to AS DATE))
       OR (e.event_type <> 'cancel' AND e.event_date = CAST(f.version_effective_date_from AS DATE)))
)
SELECT policy_id, encrypted_policy_id, policy_version_id, endorsement_type, version_effective_date_from,
       version_effective_date_to, currency, annual_endorsement_premium, version_num_of_days,
       policy_lifetime_in_days, endorsement_premium, policy_premium,
       coalesce(event_type, 'update') AS event_type, event_date
FROM tagged
