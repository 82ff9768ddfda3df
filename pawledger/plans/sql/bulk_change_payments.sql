WITH updated AS (
    SELECT *, coalesce(nullif(payment_type_name, ''), 'Unknown') AS method FROM payments
), deleted AS (
    SELECT * FROM updated WHERE (returned AND payment_date < '2025-07-01') IS NOT TRUE
), offsets AS (
    SELECT method, -payment_amount FROM deleted
    WHERE returned AND payment_id || '-R' NOT IN (SELECT payment_id FROM deleted)
), states (step, method, amount) AS (
    SELECT 1, method, payment_amount FROM updated
    UNION ALL SELECT unnest([2, 3]), method, payment_amount FROM deleted
    UNION ALL SELECT 3, * FROM offsets
), steps (step, operation, rows_affected) AS (
    SELECT 1, 'update', count(*) FROM payments WHERE coalesce(payment_type_name, '') = ''
    UNION ALL SELECT 2, 'delete', count(*) FROM payments WHERE returned AND payment_date < '2025-07-01'
    UNION ALL SELECT 3, 'insert', count(*) FROM offsets
)
SELECT step, operation, rows_affected, count(amount) AS rows_after,
    count(*) FILTER (method = 'Unknown') AS unknown_after, coalesce(sum(amount), 0) AS amount_after
FROM steps LEFT JOIN states USING (step) GROUP BY step, operation, rows_affected
