-- Chain-ladder projection per accident quarter at the end of 2024, over a relation named loss_ledger.
WITH entries AS (
    SELECT CAST(date_trunc('quarter', time_of_loss) AS DATE) AS q,
           greatest(date_diff('quarter', CAST(time_of_loss AS DATE), accounting_date), 0) AS age,
           losses_incurred_direct + lae_incurred_direct AS incurred
    FROM loss_ledger WHERE accounting_date <= DATE '2024-12-31' AND CAST(time_of_loss AS DATE) <= DATE '2024-12-31'
), reached AS (
    SELECT DISTINCT q, date_diff('quarter', q, DATE '2024-12-31') AS top FROM entries
), c AS (
    SELECT r.q, r.top, a.age, coalesce(sum(e.incurred), 0) AS total
    FROM reached r JOIN (SELECT unnest(range(0, 1000)) AS age) a ON a.age <= r.top
    LEFT JOIN entries e ON e.q = r.q AND e.age <= a.age
    GROUP BY ALL
), f AS (
    SELECT x.age, CASE WHEN sum(x.total) = 0 THEN 1.0::DOUBLE ELSE sum(y.total)::DOUBLE / sum(x.total)::DOUBLE END AS growth
    FROM c x JOIN c y ON y.q = x.q AND y.age = x.age + 1 GROUP BY 1
), factors AS (
    SELECT r.q, coalesce(product(f.growth), 1) AS factor FROM reached r LEFT JOIN f ON f.age >= r.top GROUP BY 1
)
SELECT c.q AS accident_quarter, CAST(c.age AS INTEGER) AS age_quarters, CAST(c.total AS DECIMAL(38, 6)) AS incurred_to_date,
       factor AS factor_to_ultimate, c.total::DOUBLE * factor AS ultimate_losses
FROM c JOIN factors USING (q) WHERE c.age = c.top
