WITH periods (period, first_day, last_day) AS (
    VALUES ('this_week', DATE '2026-04-24', DATE '2026-04-30'), ('last_week', DATE '2026-04-17', DATE '2026-04-23'),
        ('this_month', DATE '2026-04-01', DATE '2026-04-30'), ('last_month', DATE '2026-03-02', DATE '2026-03-31')
), figures (day, metric, label, value) AS (
    SELECT day, 'revenue', '', invoice_amount FROM active_invoices
    UNION ALL SELECT day, 'invoices', '', 1 FROM active_invoices
    UNION ALL SELECT day, 'new_client_invoices', '', 1 FROM active_invoices WHERE is_new_client
    UNION ALL SELECT CAST(payment_date AS DATE), 'collected', '', payment_amount FROM payments WHERE NOT returned
    UNION ALL SELECT day, 'category', std_category, item_total FROM tagged_items
    UNION ALL SELECT day, 'species', species_group, item_total FROM tagged_items
    UNION ALL SELECT last_day, unnest(['revenue', 'invoices', 'new_client_invoices', 'collected']), '', 0 FROM periods
    UNION ALL SELECT last_day, 'species', unnest(['Canine', 'Feline', 'Others']), 0 FROM periods
)
SELECT period, metric, label, CAST(sum(value) AS DECIMAL(24, 2)) AS value
FROM periods JOIN figures ON day BETWEEN first_day AND last_day GROUP BY period, metric, label
