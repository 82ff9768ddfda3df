SELECT payment_id,
    last(payment_date ORDER BY seq) AS payment_date,
    last(payment_amount ORDER BY seq) AS payment_amount,
    last(returned ORDER BY seq) AS returned,
    first(invoice_id ORDER BY seq) AS invoice_id,
    first(client_id ORDER BY seq) AS client_id,
    last(payment_type_name ORDER BY seq) AS payment_type_name
FROM payment_versions GROUP BY payment_id
