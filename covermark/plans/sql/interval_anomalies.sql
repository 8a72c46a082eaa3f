-- Versions that are open, zero-length, reversed or cross a year boundary.
SELECT * FROM (
    SELECT id AS policy_version_id, policy_id,
           end_date IS NULL AS is_open,
           coalesce(end_date = start_date, false) AS is_zero_length,
           coalesce(end_date < start_date, false) AS is_reversed,
           coalesce(year(end_date) <> year(start_date), false) AS crosses_year
    FROM policy_versions
) WHERE is_open OR is_zero_length OR is_reversed OR crosses_year
