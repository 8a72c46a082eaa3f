-- The successful payment behind each reserve entry and its provider.
WITH newest AS (
    SELECT * FROM payment_transactions WHERE status = 'success' AND invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC, id DESC) = 1
)
SELECT r.id AS transaction_id, r.claim_id AS claim_public_id, r.type AS transaction_type,
       CAST(r.change_date AS DATE) AS accounting_date, p.id AS payment_transaction_id,
       CASE WHEN r.type IN ('paid', 'payment_failed') THEN p.provider_type ELSE '' END AS claim_payor
FROM reserve_changes r
JOIN claims c ON c.public_id = r.claim_id AND c.test IS NOT TRUE
LEFT JOIN claim_items i ON i.public_id = r.claim_item_id
LEFT JOIN newest p ON p.invoice_id = i.payout_invoice_id
