SELECT species_group, count(DISTINCT invoice_id) AS visits, count(DISTINCT patient_id) AS patients,
    count(*) FILTER (hour(invoice_date) BETWEEN 9 AND 20) AS day_items,
    count(*) FILTER (hour(invoice_date) NOT BETWEEN 9 AND 20) AS night_items,
    coalesce(sum(item_total), 0) AS revenue
FROM (VALUES ('Canine'), ('Feline'), ('Others')) AS species (species_group) LEFT JOIN year_items USING (species_group)
GROUP BY species_group
