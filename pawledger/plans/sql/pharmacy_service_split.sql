WITH typed AS (
    SELECT invoice_id, item_total, CASE std_category WHEN 'Prescription' THEN 'Pharmacy' ELSE 'Service' END AS revenue_type,
        min(revenue_type) OVER (PARTITION BY invoice_id) AS invoice_type
    FROM year_items
)
SELECT revenue_type, coalesce(sum(item_total), 0) AS revenue,
    count(DISTINCT invoice_id) FILTER (invoice_type = revenue_type) AS invoices
FROM (VALUES ('Pharmacy'), ('Service')) AS kinds (revenue_type) LEFT JOIN typed USING (revenue_type)
GROUP BY revenue_type
