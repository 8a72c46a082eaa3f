-- The best-ranked covers of each claim's items: collision 1, comprehensive 2, others 3.
WITH ranked AS (
    SELECT DISTINCT claim_id, feature_name AS feature_type,
           CAST(CASE feature_name WHEN 'collision' THEN 1 WHEN 'comprehensive' THEN 2 ELSE 3 END AS INTEGER) AS rank
    FROM claim_items WHERE feature_name IS NOT NULL
)
SELECT claim_id, feature_type, rank FROM ranked
QUALIFY rank = min(rank) OVER (PARTITION BY claim_id)
