WITH held AS (
    SELECT 'invoice' AS entity, invoice_id AS record_id, CAST(invoice_date AS DATE) AS day, client_id,
        invoice_amount AS amount, NOT cancelled AS active
    FROM invoices
    UNION ALL
    SELECT 'payment', payment_id, CAST(payment_date AS DATE), client_id, payment_amount, NOT returned FROM payments
)
SELECT held.*, unidentified
FROM held JOIN feed_day_coverage USING (entity, day) ANTI JOIN listed_ids USING (entity, record_id)
WHERE covered
