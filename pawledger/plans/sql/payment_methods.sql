SELECT payment_type_name, coalesce(nullif(payment_type_name, ''), 'Unknown') AS method,
    count(*) AS payments, sum(payment_amount) AS amount
FROM year_payments WHERE NOT returned GROUP BY payment_type_name
