-- Monthly roll-forward of reserves per reporting code, over a relation named loss_ledger.
WITH entries AS (
    SELECT reporting_code, accounting_date, time_of_loss, direct_losses_paid + direct_lae_paid AS paid,
           unpaid_losses_reported + direct_unpaid_lae_reported AS unpaid
    FROM loss_ledger WHERE accounting_date IS NOT NULL
), spine AS (
    SELECT reporting_code, CAST(unnest(generate_series(date_trunc('month', min(accounting_date)),
           date_trunc('month', max(accounting_date)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM entries GROUP BY 1
), flagged AS (
    SELECT s.reporting_code, s.month, e.paid, e.unpaid, date_trunc('month', e.accounting_date) = s.month AS own,
           coalesce(year(e.time_of_loss) = year(e.accounting_date), false) AS this_year
    FROM spine s JOIN entries e
      ON e.reporting_code IS NOT DISTINCT FROM s.reporting_code AND e.accounting_date < s.month + INTERVAL 1 MONTH
)
SELECT reporting_code, month,
       CAST(coalesce(sum(unpaid) FILTER (NOT own), 0) AS DECIMAL(38, 6)) AS opening_reserve,
       CAST(coalesce(sum(paid + unpaid) FILTER (own AND this_year), 0) AS DECIMAL(38, 6)) AS incurred_current_year,
       CAST(coalesce(sum(paid + unpaid) FILTER (own AND NOT this_year), 0) AS DECIMAL(38, 6)) AS incurred_other_years,
       CAST(coalesce(sum(paid) FILTER (own), 0) AS DECIMAL(38, 6)) AS paid,
       CAST(coalesce(sum(unpaid), 0) AS DECIMAL(38, 6)) AS closing_reserve
FROM flagged GROUP BY 1, 2
