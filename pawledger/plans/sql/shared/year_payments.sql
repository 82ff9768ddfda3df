-- The financial year's payments, returned ones included.
SELECT * FROM payments WHERE CAST(payment_date AS DATE) BETWEEN '2025-04-01' AND '2026-03-31'
