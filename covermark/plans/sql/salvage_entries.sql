-- Salvage section of the ledger, over a relation named loss_ledger.
SELECT section, transaction_id, claim_public_id, claim_internal_id, feature_type, transaction_type,
       accounting_date, salvage_received_direct, salvage_anticipated_direct
FROM loss_ledger WHERE section = 'salvage'
