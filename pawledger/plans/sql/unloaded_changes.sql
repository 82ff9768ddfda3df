WITH versions (entity, id, request_day, seq, amount, details) AS (
    SELECT 'invoice', [invoice_id], request_day, seq, invoice_amount,
        [CAST(invoice_date AS VARCHAR), CAST(cancelled AS VARCHAR), coalesce(client_id, '')]
    FROM invoice_versions
    UNION ALL
    SELECT 'item', [invoice_id, sales_id, patient_id], request_day, item_seq, item_total,
        [patient_species, plan_category_name, plan_sub_category_name]
    FROM (SELECT *, 0 AS item_seq FROM invoice_items UNION ALL BY NAME SELECT * FROM fed_items)
    UNION ALL
    SELECT 'payment', [payment_id], request_day, seq, payment_amount,
        [CAST(payment_date AS VARCHAR), CAST(returned AS VARCHAR), payment_type_name]
    FROM payment_versions
), latest AS (
    SELECT * FROM versions QUALIFY seq = max(seq) OVER (PARTITION BY entity, id)
), held AS (
    SELECT * FROM versions WHERE seq = 0
)
SELECT entity, latest.request_day, count(*) - count(held.seq) AS missing, count(held.seq) AS outdated,
    sum(latest.amount - coalesce(held.amount, 0)) AS amount_change
FROM latest LEFT JOIN held USING (entity, id)
WHERE latest.amount IS DISTINCT FROM held.amount OR latest.details IS DISTINCT FROM held.details
GROUP BY entity, latest.request_day
