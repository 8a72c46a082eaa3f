-- Invoices whose booked claim payments differ from the money transferred.
WITH b AS (
    SELECT i.payout_invoice_id AS invoice_id, -coalesce(sum(r.amount), 0) AS booked
    FROM reserve_changes r LEFT JOIN claim_items i ON i.public_id = r.claim_item_id
    WHERE r.type IN ('paid', 'payment_failed') GROUP BY 1
), t AS (
    SELECT invoice_id, coalesce(sum(amount), 0) AS transferred
    FROM payment_transactions WHERE status = 'success' GROUP BY 1
)
SELECT coalesce(b.invoice_id, t.invoice_id) AS invoice_id,
       CAST(coalesce(booked, 0) AS DECIMAL(38, 6)) AS booked,
       CAST(coalesce(transferred, 0) AS DECIMAL(38, 6)) AS transferred,
       CAST(coalesce(booked, 0) - coalesce(transferred, 0) AS DECIMAL(38, 6)) AS difference,
       CASE WHEN transferred IS NULL THEN 'not transferred' WHEN booked IS NULL THEN 'not booked' ELSE 'amount' END AS reason
FROM b FULL JOIN t ON b.invoice_id IS NOT DISTINCT FROM t.invoice_id
WHERE coalesce(booked, 0) <> coalesce(transferred, 0)
