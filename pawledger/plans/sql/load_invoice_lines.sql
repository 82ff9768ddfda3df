WITH providers AS (
    SELECT invoice_id, sales_id, first(provider_name ORDER BY id) AS provider_name
    FROM invoice_lines WHERE sales_id <> '' GROUP BY invoice_id, sales_id
)
SELECT invoice_id, sales_id, invoice_date, invoice_amount, invoice_type, cancelled, clinic_id, client_id,
    client_first_name, client_last_name, mobile_phone, patient_id, patient_species, plan_item_id, plan_item_name,
    plan_category_name, plan_sub_category_name, quantity, total, provider_name
FROM invoice_lines ANTI JOIN winning_invoices USING (invoice_id)
UNION ALL
SELECT invoice_id, coalesce(sales_id, ''), invoice_date, invoice_amount, invoice_type, upper(CAST(cancelled AS VARCHAR)),
    fed.clinic_id, fed.client_id, first_name, last_name, mobile_phone, patient_id, patient_species, plan_item_id,
    plan_item_name, plan_category_name, plan_sub_category_name, quantity, item_total, provider_name
FROM winning_invoices AS fed
    LEFT JOIN fed_items USING (page_id, record_pos, invoice_id, invoice_date)
    LEFT JOIN providers USING (invoice_id, sales_id)
    LEFT JOIN pet_owners ON pet_owners.client_id = nullif(fed.client_id, '')
