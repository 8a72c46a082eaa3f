-- Eighteen measure sums per (claim, section, transaction) through 2024-12-31,
-- over a relation named loss_ledger.
SELECT claim_public_id, section, transaction_id,
       CAST(sum(direct_losses_paid) AS DECIMAL(38, 6)) AS direct_losses_paid,
       CAST(sum(unpaid_losses_reported) AS DECIMAL(38, 6)) AS unpaid_losses_reported,
       CAST(sum(defense_direct_lae_paid) AS DECIMAL(38, 6)) AS defense_direct_lae_paid,
       CAST(sum(defense_direct_unpaid_lae_reported) AS DECIMAL(38, 6)) AS defense_direct_unpaid_lae_reported,
       CAST(sum(adjusting_direct_lae_paid) AS DECIMAL(38, 6)) AS adjusting_direct_lae_paid,
       CAST(sum(adjusting_direct_unpaid_lae_reported) AS DECIMAL(38, 6)) AS adjusting_direct_unpaid_lae_reported,
       CAST(sum(salvage_received_direct) AS DECIMAL(38, 6)) AS salvage_received_direct,
       CAST(sum(salvage_anticipated_direct) AS DECIMAL(38, 6)) AS salvage_anticipated_direct,
       CAST(sum(subro_received_direct) AS DECIMAL(38, 6)) AS subro_received_direct,
       CAST(sum(subro_anticipated_direct) AS DECIMAL(38, 6)) AS subro_anticipated_direct,
       CAST(sum(losses_paid_direct_net_of_salvage_subro) AS DECIMAL(38, 6)) AS losses_paid_direct_net_of_salvage_subro,
       CAST(sum(unpaid_losses_net_of_salvage_subro) AS DECIMAL(38, 6)) AS unpaid_losses_net_of_salvage_subro,
       CAST(sum(losses_incurred_direct) AS DECIMAL(38, 6)) AS losses_incurred_direct,
       CAST(sum(direct_lae_paid) AS DECIMAL(38, 6)) AS direct_lae_paid,
       CAST(sum(direct_unpaid_lae_reported) AS DECIMAL(38, 6)) AS direct_unpaid_lae_reported,
       CAST(sum(defense_direct_lae_incurred) AS DECIMAL(38, 6)) AS defense_direct_lae_incurred,
       CAST(sum(adjusting_direct_lae_incurred) AS DECIMAL(38, 6)) AS adjusting_direct_lae_incurred,
       CAST(sum(lae_incurred_direct) AS DECIMAL(38, 6)) AS lae_incurred_direct
FROM loss_ledger
WHERE accounting_date <= DATE '2024-12-31'
GROUP BY claim_public_id, section, transaction_id
