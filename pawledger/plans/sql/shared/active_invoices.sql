-- Uncancelled invoices with their day and tags.
SELECT invoices.*, CAST(invoice_date AS DATE) AS day,
    CASE WHEN hour(invoice_date) BETWEEN 9 AND 20 THEN 'Day' ELSE 'Night' END AS shift,
    coalesce(client_id <> '' AND CAST(first_activity AS DATE) = CAST(invoice_date AS DATE), false) AS is_new_client
FROM invoices LEFT JOIN pet_owners USING (client_id)
WHERE NOT cancelled
