-- Table function: the loss report of a period and some countries, over a view of the stored ledger.
CREATE OR REPLACE TEMPORARY FUNCTION {name}(from_date DATE, to_date DATE, countries ARRAY<STRING>)
RETURNS TABLE
RETURN
WITH period AS (
    SELECT *, coalesce(array_contains(countries, country_claim_occurred), false) AS chosen FROM {ledger}
    WHERE accounting_date BETWEEN from_date AND to_date
      AND accounting_month BETWEEN date_format(from_date, 'yyyy-MM') AND date_format(to_date, 'yyyy-MM')
), eligible AS (
    SELECT claim_public_id AS claim
    FROM period
    GROUP BY claim_public_id
    HAVING max(chosen)
       AND NOT max(coalesce(status = 'cancelled', false))
), entries AS (
    SELECT * FROM period JOIN eligible ON claim_public_id = claim
), claims AS (
    SELECT claim_public_id AS claim, max(struct(
               created_at, accounting_date, section, transaction_id, status, time_of_loss, report_time,
               policy, policy_internal_id, form, state_claim_occurred)) AS newest
    FROM entries GROUP BY claim_public_id
), transactions AS (
    SELECT claim_public_id AS claim, section AS of_section, transaction_id AS of_transaction, max(struct(
               accounting_date, created_at, feature_type, transaction_type, reporting_code, line_of_business)) AS latest
    FROM entries GROUP BY claim_public_id, section, transaction_id
)
SELECT e.claim_public_id AS general_claim, e.claim_internal_id, e.country_claim_occurred AS country,
       c.newest.status, t.latest.feature_type, c.newest.time_of_loss, c.newest.report_time,
       CASE t.latest.transaction_type WHEN 'final_payment' THEN 'open' ELSE t.latest.transaction_type END AS transaction_type,
       e.accounting_date, c.newest.policy, c.newest.policy_internal_id, c.newest.form, t.latest.line_of_business,
       c.newest.state_claim_occurred AS state, t.latest.reporting_code, e.section, e.transaction_id, e.created_at,
       e.direct_losses_paid, e.unpaid_losses_reported, e.losses_incurred_direct, e.direct_lae_paid,
       e.direct_unpaid_lae_reported, e.lae_incurred_direct
FROM entries e
JOIN claims c ON e.claim_public_id = c.claim
JOIN transactions t ON e.claim_public_id = t.claim AND e.section = t.of_section AND e.transaction_id = t.of_transaction
