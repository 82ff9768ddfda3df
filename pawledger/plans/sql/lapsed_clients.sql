WITH billed AS (
    SELECT *, CAST(invoice_date AS DATE) AS day FROM active_lines WHERE client_id <> '' AND day <= DATE '2026-04-30'
), rhythms AS (
    SELECT client_id, count(*) AS visits, max(day) AS last_visit, CAST(median(gap) AS DECIMAL(10, 1)) AS usual_gap_days,
        DATE '2026-04-30' - max(day) AS days_absent
    FROM (
        SELECT client_id, day, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap
        FROM (SELECT DISTINCT client_id, day FROM billed)
    )
    GROUP BY client_id
), spending AS (
    SELECT client_id, coalesce(sum(amount) FILTER (invoice_id IS NOT NULL), 0) AS spend
    FROM (SELECT client_id, invoice_id, max(invoice_amount) AS amount FROM billed GROUP BY 1, 2)
    GROUP BY client_id
)
SELECT client_id, first_name, last_name, mobile_phone, visits, last_visit, usual_gap_days, days_absent, spend
FROM pet_owners JOIN rhythms USING (client_id) JOIN spending USING (client_id)
WHERE upper(is_otc_client) IS DISTINCT FROM 'TRUE'
    AND visits >= 4 AND days_absent >= 60 AND days_absent > 3 * usual_gap_days
