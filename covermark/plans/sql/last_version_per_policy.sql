-- The version with the latest start per policy, ties to the higher id, and the version count.
SELECT policy_id, id AS policy_version_id, start_date, end_date, versions FROM (
    SELECT *, count(*) OVER (PARTITION BY policy_id) AS versions,
           row_number() OVER (PARTITION BY policy_id ORDER BY start_date DESC, id DESC) AS rn
    FROM policy_versions
) WHERE rn = 1
