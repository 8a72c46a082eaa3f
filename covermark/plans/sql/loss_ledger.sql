-- Claims loss ledger in plain SQL (DuckDB dialect): each section joined to the
-- claims and policies on its own, then a union, as a reader would write it.
WITH real_claims AS (
    SELECT * FROM claims WHERE test IS NOT TRUE
), pol AS (
    SELECT encrypted_id, id FROM policies
), reserve AS (
    SELECT 'reserve' AS section, r.id AS transaction_id, r.claim_id AS claim_public_id,
           i.feature_name AS feature_type, r.type AS transaction_type,
           CAST(r.change_date AS DATE) AS accounting_date,
           coalesce(r.amount, 0) AS a,
           r.type IN ('paid', 'payment_failed', 'deductible_utilized', 'deductible_unutilized') AS settled,
           (i.item_type IS NULL OR i.item_type = 'loss') AS is_loss,
           (i.item_type = 'expense' AND i.expense_type = 'defense_and_cost_containment') AS is_defense,
           (i.item_type = 'expense' AND i.expense_type IS NOT NULL
                AND i.expense_type <> 'defense_and_cost_containment') AS is_adjusting
    FROM reserve_changes r LEFT JOIN claim_items i ON i.public_id = r.claim_item_id
), reserve_rows AS (
    SELECT section, transaction_id, claim_public_id, feature_type, transaction_type, accounting_date,
           CASE WHEN is_loss AND settled THEN -a ELSE 0 END AS direct_losses_paid,
           CASE WHEN is_loss THEN a ELSE 0 END AS unpaid_losses_reported,
           CASE WHEN is_defense AND settled THEN -a ELSE 0 END AS defense_direct_lae_paid,
           CASE WHEN is_defense THEN a ELSE 0 END AS defense_direct_unpaid_lae_reported,
           CASE WHEN is_adjusting AND settled THEN -a ELSE 0 END AS adjusting_direct_lae_paid,
           CASE WHEN is_adjusting THEN a ELSE 0 END AS adjusting_direct_unpaid_lae_reported,
           0 AS salvage_received_direct, 0 AS salvage_anticipated_direct,
           0 AS subro_received_direct, 0 AS subro_anticipated_direct
    FROM reserve
), fee_rows AS (
    SELECT 'fees', id, claim_public_id, split_part(grouping_key, '::', 1), event_type,
           CAST("timestamp" AS DATE),
           0, 0, 0, 0,
           CASE WHEN event_type = 'payment' THEN amount ELSE 0 END,
           CASE WHEN event_type = 'payment' THEN -amount ELSE amount END,
           0, 0, 0, 0
    FROM adjuster_fees
), subro_rows AS (
    SELECT 'subro', id, claim_public_id, feature_type, change_type, CAST("timestamp" AS DATE),
           0, 0, 0, 0, 0, 0, 0, 0,
           coalesce(recovered_funds_change, 0), coalesce(estimated_recovery_change, 0)
    FROM subrogation_logs
), by_public AS (
    SELECT * FROM reserve_rows UNION ALL SELECT * FROM fee_rows UNION ALL SELECT * FROM subro_rows
), events AS (
    SELECT id AS vehicle_id, claim_id, 'final' AS kind, final_salvage_amount_modified_date AS t,
           final_salvage_amount AS amount
    FROM involved_vehicles WHERE final_salvage_amount IS NOT NULL
    UNION ALL
    SELECT id, claim_id, 'expected', expected_salvage_amount_modified_date, expected_salvage_amount
    FROM involved_vehicles WHERE expected_salvage_amount IS NOT NULL
    UNION ALL
    SELECT id, claim_id, 'expected_reversal', final_salvage_amount_modified_date, -expected_salvage_amount
    FROM involved_vehicles
    WHERE final_salvage_amount IS NOT NULL AND expected_salvage_amount IS NOT NULL
      AND salvage_lot_number IS NOT NULL
), ranked AS (
    SELECT DISTINCT claim_id, feature_name,
           CASE feature_name WHEN 'collision' THEN 1 WHEN 'comprehensive' THEN 2 ELSE 3 END AS rnk
    FROM claim_items WHERE feature_name IS NOT NULL
), attribution AS (
    SELECT claim_id, feature_name FROM ranked
    QUALIFY rnk = min(rnk) OVER (PARTITION BY claim_id)
), salvage_rows AS (
    SELECT 'salvage' AS section, e.vehicle_id AS transaction_id, c.public_id AS claim_public_id,
           a.feature_name AS feature_type, e.kind AS transaction_type, CAST(e.t AS DATE) AS accounting_date,
           0 AS p1, 0 AS p2, 0 AS p3, 0 AS p4, 0 AS p5, 0 AS p6,
           CASE WHEN e.kind = 'final' THEN e.amount ELSE 0 END AS salvage_received_direct,
           CASE WHEN e.kind = 'final' THEN 0 ELSE e.amount END AS salvage_anticipated_direct,
           0 AS s1, 0 AS s2
    FROM events e JOIN attribution a ON a.claim_id = e.claim_id JOIN claims c ON c.id = e.claim_id
), entries AS (
    SELECT * FROM by_public UNION ALL SELECT * FROM salvage_rows
), base AS (
    SELECT e.section, e.transaction_id, e.claim_public_id, c.id AS claim_internal_id, e.feature_type,
           e.transaction_type, e.accounting_date, c.status, c.incident_state AS state_claim_occurred,
           c.incident_country AS country_claim_occurred, c.incident_date AS time_of_loss,
           c.submitted_at AS report_time, c.policy_public_id AS policy, p.id AS policy_internal_id,
           CASE WHEN e.feature_type IN ('collision', 'comprehensive', 'rental') THEN 'Auto Physical Damage'
                WHEN e.feature_type IN ('property_damage_liability', 'bodily_injury_liability', 'um_pd', 'uim_pd',
                                        'um_bi', 'uim_bi', 'medical_payments') THEN 'Other PP Auto Liability'
                WHEN e.feature_type = 'personal_injury_protection' THEN 'PP Auto No-Fault (PIP)'
                ELSE 'unknown' END AS reporting_code,
           'CAR' AS line_of_business, 'PP' AS form, '' AS catastrophe_number,
           CAST(e.direct_losses_paid AS DECIMAL(38, 6)) AS direct_losses_paid,
           CAST(e.unpaid_losses_reported AS DECIMAL(38, 6)) AS unpaid_losses_reported,
           CAST(e.defense_direct_lae_paid AS DECIMAL(38, 6)) AS defense_direct_lae_paid,
           CAST(e.defense_direct_unpaid_lae_reported AS DECIMAL(38, 6)) AS defense_direct_unpaid_lae_reported,
           CAST(e.adjusting_direct_lae_paid AS DECIMAL(38, 6)) AS adjusting_direct_lae_paid,
           CAST(e.adjusting_direct_unpaid_lae_reported AS DECIMAL(38, 6)) AS adjusting_direct_unpaid_lae_reported,
           CAST(e.salvage_received_direct AS DECIMAL(38, 6)) AS salvage_received_direct,
           CAST(e.salvage_anticipated_direct AS DECIMAL(38, 6)) AS salvage_anticipated_direct,
           CAST(e.subro_received_direct AS DECIMAL(38, 6)) AS subro_received_direct,
           CAST(e.subro_anticipated_direct AS DECIMAL(38, 6)) AS subro_anticipated_direct
    FROM entries e
    JOIN real_claims c ON c.public_id = e.claim_public_id
    LEFT JOIN pol p ON p.encrypted_id = c.policy_public_id
)
SELECT *,
       direct_losses_paid - salvage_received_direct - subro_received_direct
           AS losses_paid_direct_net_of_salvage_subro,
       unpaid_losses_reported - salvage_anticipated_direct - subro_anticipated_direct
           AS unpaid_losses_net_of_salvage_subro,
       direct_losses_paid - salvage_received_direct - subro_received_direct
           + unpaid_losses_reported - salvage_anticipated_direct - subro_anticipated_direct
           AS losses_incurred_direct,
       defense_direct_lae_paid + adjusting_direct_lae_paid AS direct_lae_paid,
       defense_direct_unpaid_lae_reported + adjusting_direct_unpaid_lae_reported AS direct_unpaid_lae_reported,
       defense_direct_lae_paid + defense_direct_unpaid_lae_reported AS defense_direct_lae_incurred,
       adjusting_direct_lae_paid + adjusting_direct_unpaid_lae_reported AS adjusting_direct_lae_incurred,
       defense_direct_lae_paid + adjusting_direct_lae_paid
           + defense_direct_unpaid_lae_reported + adjusting_direct_unpaid_lae_reported AS lae_incurred_direct
FROM base
