WITH kept AS (
    SELECT *, payment_amount > 0 AND row_number() OVER (PARTITION BY invoice_id, payment_amount) > 1 AS is_copy
    FROM payments WHERE NOT returned AND invoice_id <> ''
)
SELECT invoice_id, invoices.client_id, invoice_amount, sum(payment_amount) AS paid,
    count(*) FILTER (is_copy) AS surplus_copies, max(payment_date) AS last_paid,
    least(paid - invoice_amount, sum(payment_amount) FILTER (is_copy)) AS excess
FROM invoices JOIN kept USING (invoice_id)
GROUP BY 1, 2, 3 HAVING surplus_copies > 0 AND excess > 0
