SELECT strftime(payment_date, '%Y-%m') AS month, sum(payment_amount) AS collected FROM payments GROUP BY ALL
