WITH billed AS (
    SELECT count(*) AS invoices, coalesce(sum(invoice_amount), 0) AS revenue, count(DISTINCT client_id) AS clients,
        count(*) FILTER (is_new_client) AS new_client_invoices, count(*) FILTER (NOT is_new_client) AS returning_invoices
    FROM year_invoices
), paid AS (
    SELECT count(*) FILTER (NOT returned) AS payments,
        coalesce(sum(payment_amount) FILTER (NOT returned), 0) AS collected,
        count(*) FILTER (returned) AS returned_payments,
        coalesce(sum(payment_amount) FILTER (returned), 0) AS returned_amount
    FROM year_payments
)
SELECT *, revenue - collected AS outstanding,
    0.01 * CAST(coalesce(round(100 * revenue / nullif(invoices, 0)), 0) AS BIGINT) AS avg_invoice,
    0.1 * CAST(coalesce(round(1000 * collected / nullif(revenue, 0)), 0) AS BIGINT) AS collection_pct,
    0.1 * CAST(coalesce(round(1000 * outstanding / nullif(revenue, 0)), 0) AS BIGINT) AS outstanding_pct,
    0.1 * CAST(coalesce(round(1000 * new_client_invoices / nullif(invoices, 0)), 0) AS BIGINT) AS new_pct,
    0.1 * CAST(coalesce(round(1000 * returning_invoices / nullif(invoices, 0)), 0) AS BIGINT) AS returning_pct,
    CASE WHEN collection_pct >= 85 THEN 'good' WHEN collection_pct >= 60 THEN 'neutral' ELSE 'poor' END AS collection_band
FROM billed POSITIONAL JOIN paid
