WITH layout (span, metric, label) AS (
    SELECT 'week', unnest(['revenue', 'invoices', 'new_client_invoices', 'collected', 'collection_rate']), ''
    UNION ALL SELECT 'week', 'category', category FROM category_rules
    UNION ALL SELECT 'month', unnest(['revenue', 'invoices', 'new_client_invoices']), ''
    UNION ALL SELECT 'month', 'species', unnest(['Canine', 'Feline', 'Others'])
), figures AS (
    SELECT * FROM period_comparison
    UNION ALL
    SELECT period, 'collection_rate', '', 0.1 * CAST(round(
        1000 * sum(value) FILTER (metric = 'collected') / nullif(sum(value) FILTER (metric = 'revenue'), 0)) AS BIGINT)
    FROM period_comparison GROUP BY period
)
SELECT span, metric, label,
    coalesce(sum(value) FILTER (period = 'last_' || span), 0) AS previous_value,
    coalesce(sum(value) FILTER (period = 'this_' || span), 0) AS current_value,
    0.1 * CAST(round(1000 * (current_value - previous_value) / nullif(previous_value, 0)) AS BIGINT) AS change_pct,
    CASE change_pct > 0 WHEN true THEN 'up' WHEN false THEN 'down' END AS trend
FROM layout LEFT JOIN figures USING (metric, label) GROUP BY span, metric, label
