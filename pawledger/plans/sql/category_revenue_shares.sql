WITH categories AS (
    SELECT category AS std_category, coalesce(sum(item_total), 0) AS revenue
    FROM category_rules LEFT JOIN year_items ON std_category = category GROUP BY category
), invoiced AS (
    SELECT coalesce(nullif(floor(sum(invoice_amount) + 0.5), 0), 1) AS base FROM year_invoices
)
SELECT *, CASE WHEN revenue > 0
    THEN 0.1 * CAST(round(1000 * floor(revenue + 0.5) / (SELECT base FROM invoiced)) AS BIGINT) END AS share_pct
FROM categories
