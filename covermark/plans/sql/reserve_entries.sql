-- Reserve section of the ledger, over a relation named loss_ledger.
SELECT section, transaction_id, claim_public_id, claim_internal_id, feature_type, transaction_type,
       accounting_date, direct_losses_paid, unpaid_losses_reported, defense_direct_lae_paid,
       defense_direct_unpaid_lae_reported, adjusting_direct_lae_paid, adjusting_direct_unpaid_lae_reported
FROM loss_ledger WHERE section = 'reserve'
