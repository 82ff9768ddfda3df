SELECT invoice_id, sales_id, patient_id, std_category, species_group FROM tagged_items
