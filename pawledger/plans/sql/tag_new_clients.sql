WITH batched AS (
    SELECT invoice_id, client_id, CAST(invoice_date AS DATE) AS day,
        DATE '2025-04-01' + 7 * CAST(floor((day - DATE '2025-04-01') / 7) AS INTEGER) AS batch_start
    FROM invoices
), batches AS (
    SELECT batch_start, list(DISTINCT day) AS days FROM batched GROUP BY batch_start
)
SELECT invoice_id, batch_start,
    coalesce(client_id <> '' AND CAST(first_activity AS DATE) = day, false) AS new_on_day,
    coalesce(client_id <> '' AND list_contains(days, CAST(first_activity AS DATE)), false) AS new_in_batch
FROM batched JOIN batches USING (batch_start) LEFT JOIN pet_owners USING (client_id)
