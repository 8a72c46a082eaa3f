-- Final result of the reserve stream: reserve entries over distinct reserve change ids.
SELECT DISTINCT transaction_id, claim_public_id, feature_type, transaction_type, accounting_date,
       direct_losses_paid, unpaid_losses_reported, defense_direct_lae_paid, defense_direct_unpaid_lae_reported,
       adjusting_direct_lae_paid, adjusting_direct_unpaid_lae_reported
FROM loss_ledger WHERE section = 'reserve'
