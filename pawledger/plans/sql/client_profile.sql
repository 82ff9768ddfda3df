WITH category_spend AS (
    SELECT client_id, std_category, sum(item_total) AS spend
    FROM active_invoices JOIN tagged_items USING (invoice_id) GROUP BY ALL
)
SELECT client_id,
    (SELECT count(*) FROM active_invoices WHERE client_id = owners.client_id) AS invoices,
    (SELECT coalesce(sum(invoice_amount), 0) FROM active_invoices WHERE client_id = owners.client_id) AS spend,
    (SELECT max(invoice_date) FROM active_invoices WHERE client_id = owners.client_id) AS last_visit,
    (SELECT coalesce(sum(payment_amount), 0) FROM payments WHERE client_id = owners.client_id AND NOT returned) AS paid,
    (SELECT count(DISTINCT nullif(patient_id, '')) FROM patients WHERE client_id = owners.client_id) AS pets,
    (SELECT count(*) FROM appointments WHERE client_id = owners.client_id) AS appointments,
    (SELECT count(*) FROM appointments
     WHERE client_id = owners.client_id AND upper(is_no_show) IN ('TRUE', '1', 'YES')) AS no_shows,
    (SELECT count(*) FROM lab_reports WHERE client_id = owners.client_id AND lower(status) = 'pending') AS pending_labs,
    (SELECT first(std_category ORDER BY spend DESC, std_category) FROM category_spend
     WHERE client_id = owners.client_id) AS top_category
FROM pet_owners AS owners
