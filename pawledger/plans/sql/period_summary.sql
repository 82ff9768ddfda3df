WITH figures (metric, label, value) AS (
    SELECT 'revenue', '', sum(invoice_amount) FROM year_invoices
    UNION ALL SELECT 'invoices', '', count(*) FROM year_invoices
    UNION ALL SELECT 'new_client_invoices', '', count(*) FROM year_invoices WHERE is_new_client
    UNION ALL SELECT 'collected', '', sum(payment_amount) FROM year_payments WHERE NOT returned
    UNION ALL SELECT 'category', std_category, item_total FROM year_items
    UNION ALL SELECT 'species', species_group, item_total FROM year_items
    UNION ALL SELECT 'species', unnest(['Canine', 'Feline', 'Others']), 0
)
SELECT metric, label, CAST(coalesce(sum(value), 0) AS DECIMAL(24, 2)) AS value FROM figures GROUP BY metric, label
