-- Earned premium posted in 2024 beside what the days of cover in that year call for.
WITH cover AS (
    SELECT id AS policy_id, coalesce(premium, 0) AS premium,
           CASE WHEN status = 'pending' THEN 0 ELSE greatest(0, date_diff('day',
               greatest(CAST(effective_date AS DATE), DATE '2024-01-01'),
               least(coalesce(CAST(canceled_date AS DATE), CAST(renewal_date AS DATE), CAST(effective_date AS DATE) + 365), DATE '2025-01-01')))
           END AS days
    FROM policies
), posted AS (
    SELECT policy_id, count(*) AS postings, sum(value) AS posted
    FROM daily_earned_premium WHERE year(accounting_date) = 2024 GROUP BY 1
), both_sides AS (
    SELECT policy_id, CAST(coalesce(days, 0) AS INTEGER) AS covered_days, coalesce(postings, 0) AS postings,
           coalesce(posted, 0) AS posted,
           CAST((2 * CAST(coalesce(premium, 0) * 100 AS HUGEINT) * coalesce(days, 0) + 365) // 730 AS DECIMAL(30, 0)) / 100 AS expected
    FROM cover FULL JOIN posted USING (policy_id)
)
SELECT policy_id, covered_days, postings, CAST(posted AS DECIMAL(38, 6)) AS posted, CAST(expected AS DECIMAL(38, 6)) AS expected,
       CAST(CAST(posted AS DECIMAL(38, 6)) - CAST(expected AS DECIMAL(38, 6)) AS DECIMAL(38, 6)) AS difference
FROM both_sides
WHERE abs(CAST(posted AS DECIMAL(38, 6)) - CAST(expected AS DECIMAL(38, 6))) * 100 > postings
