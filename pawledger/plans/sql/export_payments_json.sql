SELECT payment_id, client_id, invoice_id, strftime(payment_date, '%Y-%m-%d %H:%M:%S') AS payment_date,
    CAST(payment_amount AS DOUBLE) AS payment_amount, payment_type_name, returned
FROM payments
