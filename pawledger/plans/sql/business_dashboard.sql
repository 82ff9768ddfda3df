WITH kpis AS (
    SELECT CAST(COLUMNS(['revenue', 'invoices', 'collected', 'outstanding', 'returned_amount',
        'new_client_invoices', 'clients', 'collection_pct']) AS DECIMAL(24, 4))
    FROM revenue_kpis
)
SELECT 'revenue_kpis' AS panel, label, value FROM kpis UNPIVOT (value FOR label IN (*))
UNION ALL SELECT 'revenue_by_shift', shift, CAST(revenue AS DECIMAL(24, 4)) FROM revenue_by_shift
UNION ALL SELECT 'species_breakdown', species_group, CAST(revenue AS DECIMAL(24, 4)) FROM species_breakdown
UNION ALL SELECT 'category_revenue_shares', std_category, CAST(revenue AS DECIMAL(24, 4)) FROM category_revenue_shares
UNION ALL SELECT 'top_subcategories', sub_category, CAST(revenue AS DECIMAL(24, 4)) FROM top_subcategories
UNION ALL SELECT 'pharmacy_service_split', revenue_type, CAST(revenue AS DECIMAL(24, 4)) FROM pharmacy_service_split
UNION ALL SELECT 'payment_methods', method, CAST(amount AS DECIMAL(24, 4)) FROM payment_methods
UNION ALL SELECT 'stock_summary', stock_status, skus FROM stock_summary
UNION ALL SELECT 'top_stock_subcategories', sub_category, stock_value FROM top_stock_subcategories
UNION ALL SELECT 'top_food_stock', stock_name, stock_value FROM top_food_stock
UNION ALL SELECT 'stock_alerts', stock_name, onhand_qty FROM stock_alerts
UNION ALL SELECT 'period_comparison', period, value FROM period_comparison WHERE metric = 'revenue'
