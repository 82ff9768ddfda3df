-- Stored items with their day and tags.
SELECT *, CAST(invoice_date AS DATE) AS day,
    coalesce(nullif(regexp_extract(patient_species, '^\s*(Canine|Feline)\s*$', 1), ''), 'Others') AS species_group,
    (SELECT arg_min(category, priority) FROM category_rules
     WHERE regexp_matches(lower(coalesce(plan_category_name, '')), pattern)) AS std_category
FROM invoice_items
