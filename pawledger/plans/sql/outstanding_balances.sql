WITH balances AS (
    SELECT invoice_id, max(invoice_amount) AS billed,
        (SELECT coalesce(sum(payment_amount), 0) FROM payments WHERE payments.invoice_id = active_lines.invoice_id) AS paid
    FROM active_lines GROUP BY invoice_id
)
SELECT CAST(row_number() OVER (ORDER BY billed - paid DESC, invoice_id NULLS FIRST) AS INTEGER) AS "position",
    *, billed - paid AS balance
FROM balances WHERE billed > paid ORDER BY 1 LIMIT 20
