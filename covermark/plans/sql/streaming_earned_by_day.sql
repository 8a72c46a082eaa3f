-- Final result of the earned-postings stream: every posting counts, policies counted once per day.
SELECT accounting_date, CAST(sum(value) AS DECIMAL(38, 6)) AS earned, count(DISTINCT policy_id) AS policies
FROM daily_earned_premium GROUP BY 1
