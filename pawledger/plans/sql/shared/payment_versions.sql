-- Stored payments (seq 0) and usable fed ones.
SELECT *, 0 AS seq FROM payments
UNION ALL BY NAME
SELECT * FROM fed_payments WHERE payment_id IS NOT NULL
