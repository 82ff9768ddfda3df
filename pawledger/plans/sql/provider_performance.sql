SELECT provider_name, count(DISTINCT invoice_id) AS cases, sum(total) AS revenue
FROM active_lines WHERE sales_id <> '' AND provider_name <> '' GROUP BY ALL
