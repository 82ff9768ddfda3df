SELECT client_id, first_name, last_name, pet_owners.mobile_phone, max(invoice_date) AS last_visit
FROM pet_owners JOIN active_lines USING (client_id) GROUP BY ALL
