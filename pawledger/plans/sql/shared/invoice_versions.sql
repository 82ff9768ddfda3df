-- Stored invoices (seq 0) and usable fed ones, with their tags.
WITH versions AS (
    SELECT *, 0 AS seq, CASE WHEN hour(invoice_date) BETWEEN 9 AND 20 THEN 'Day' ELSE 'Night' END AS shift
    FROM invoices
    UNION ALL BY NAME
    SELECT * FROM fed_invoices WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT invoice_id, invoice_date, invoice_amount, cancelled, client_id, shift,
    coalesce(client_id <> '' AND CAST(first_activity AS DATE) = CAST(invoice_date AS DATE), false) AS is_new_client,
    request_day, seq
FROM versions LEFT JOIN pet_owners USING (client_id)
