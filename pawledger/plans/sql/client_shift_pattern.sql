SELECT client_id, count(*) AS total_visits,
    count(*) FILTER (shift = 'Day') AS day_visits, count(*) FILTER (shift = 'Night') AS night_visits,
    coalesce(sum(invoice_amount) FILTER (shift = 'Day'), 0) AS day_spend,
    coalesce(sum(invoice_amount) FILTER (shift = 'Night'), 0) AS night_spend,
    CASE count(DISTINCT shift) WHEN 2 THEN 'both' ELSE lower(min(shift)) || '_only' END AS segment
FROM year_invoices GROUP BY client_id
