-- Payments beyond the reserve held at their moment, per claim and feature.
WITH changes AS (
    SELECT DISTINCT ON (id) * FROM reserve_changes
), told AS (
    SELECT *, coalesce(sum(amount) OVER earlier, 0) AS held,
           max(CASE WHEN type IN ('initial_reserve', 'reserve_adjustment') THEN change_date END) OVER earlier AS set_at
    FROM changes
    WINDOW earlier AS (PARTITION BY claim_id, feature_id ORDER BY change_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id AS transaction_id, claim_id AS claim_public_id, feature_id, change_date AS paid_at,
       CAST(-amount AS DECIMAL(38, 6)) AS payment, CAST(held AS DECIMAL(38, 6)) AS held_reserve,
       CAST(-amount - greatest(held, 0) AS DECIMAL(38, 6)) AS excess, set_at AS reserve_set_at
FROM told WHERE type = 'paid' AND -amount > 0 AND -amount > held
