SELECT plan_item_name,
    sum(coalesce(total, 0) - coalesce(item_tax_amount, 0)) AS net_revenue,
    sum(coalesce(item_discount, 0)) AS discounts,
    round(coalesce(sum(CAST(quantity AS DECIMAL(20, 4)) * purchase_cost), 0), 2) AS cost,
    net_revenue - cost AS margin,
    0.1 * CAST(coalesce(round(1000 * margin / nullif(net_revenue, 0)), 0) AS BIGINT) AS margin_pct
FROM active_lines WHERE sales_id <> '' GROUP BY plan_item_name
