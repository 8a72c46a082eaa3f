-- Closed versions that cover no time by timestamp or by UTC calendar date.
SELECT id AS policy_version_id, policy_id, start_date, end_date,
       end_date <= start_date AS zero_by_timestamp,
       CAST(end_date AS DATE) <= CAST(start_date AS DATE) AS zero_by_date
FROM policy_versions
WHERE end_date IS NOT NULL AND (end_date <= start_date OR CAST(end_date AS DATE) <= CAST(start_date AS DATE))
