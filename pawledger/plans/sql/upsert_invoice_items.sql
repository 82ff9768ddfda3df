SELECT invoice_id, sales_id, patient_id,
    first(invoice_date ORDER BY seq) AS invoice_date,
    last(item_total ORDER BY seq) AS item_total,
    last(species_group ORDER BY seq) AS species_group,
    last(std_category ORDER BY seq) AS std_category,
    last(plan_sub_category_name ORDER BY seq) AS plan_sub_category_name
FROM item_versions GROUP BY invoice_id, sales_id, patient_id
