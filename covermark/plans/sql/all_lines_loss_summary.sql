-- Monthly losses per line and country, over a relation named loss_ledger and the home and pet reports.
WITH stacked AS (
    SELECT 'car' AS line, country_claim_occurred AS country, accounting_date, direct_losses_paid, unpaid_losses_reported,
           salvage_received_direct + subro_received_direct AS received,
           salvage_anticipated_direct + subro_anticipated_direct AS anticipated, losses_incurred_direct,
           direct_lae_paid, direct_unpaid_lae_reported, lae_incurred_direct, claim_public_id AS claim
    FROM loss_ledger
    UNION ALL
    SELECT 'home', country, accounting_date, direct_losses_paid, unpaid_losses_reported, salvage_and_subro_received_direct,
           salvage_and_subro_anticipated_direct, losses_incurred_direct, direct_lae_paid, direct_unpaid_lae_reported,
           lae_incurred_direct, general_claim
    FROM home_loss_report
    UNION ALL
    SELECT 'pet', 'US', accounting_date, direct_losses_paid, unpaid_losses_reported, salvage_and_subro_received_direct,
           salvage_and_subro_anticipated_direct, losses_incurred_direct, direct_lae_paid, direct_unpaid_lae_reported,
           lae_incurred_direct, general_claim
    FROM pet_loss_report
)
SELECT line, upper(trim(country)) AS country, CAST(date_trunc('month', accounting_date) AS DATE) AS month,
       CAST(coalesce(sum(direct_losses_paid), 0) AS DECIMAL(38, 6)) AS direct_losses_paid,
       CAST(coalesce(sum(unpaid_losses_reported), 0) AS DECIMAL(38, 6)) AS unpaid_losses_reported,
       CAST(coalesce(sum(received), 0) AS DECIMAL(38, 6)) AS recoveries_received,
       CAST(coalesce(sum(anticipated), 0) AS DECIMAL(38, 6)) AS recoveries_anticipated,
       CAST(coalesce(sum(losses_incurred_direct), 0) AS DECIMAL(38, 6)) AS losses_incurred_direct,
       CAST(coalesce(sum(direct_lae_paid), 0) AS DECIMAL(38, 6)) AS direct_lae_paid,
       CAST(coalesce(sum(direct_unpaid_lae_reported), 0) AS DECIMAL(38, 6)) AS direct_unpaid_lae_reported,
       CAST(coalesce(sum(lae_incurred_direct), 0) AS DECIMAL(38, 6)) AS lae_incurred_direct,
       count(DISTINCT claim) AS claims
FROM stacked GROUP BY ALL
