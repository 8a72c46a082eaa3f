-- Monthly ledger totals per reporting line, over a relation named loss_ledger.
SELECT reporting_code, CAST(date_trunc('month', accounting_date) AS DATE) AS month,
       CAST(sum(direct_losses_paid) AS DECIMAL(38, 6)) AS direct_losses_paid,
       CAST(sum(unpaid_losses_reported) AS DECIMAL(38, 6)) AS unpaid_losses_reported,
       CAST(sum(losses_incurred_direct) AS DECIMAL(38, 6)) AS losses_incurred_direct,
       CAST(sum(lae_incurred_direct) AS DECIMAL(38, 6)) AS lae_incurred_direct,
       count(*) AS entries,
       count(DISTINCT claim_public_id) AS claims
FROM loss_ledger
GROUP BY 1, 2
