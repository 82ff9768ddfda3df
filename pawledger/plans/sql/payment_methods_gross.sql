SELECT payment_type_name, count(*) AS transactions, sum(payment_amount) AS amount FROM payments GROUP BY ALL
