-- Stored items (seq 0) and fed ones, with their tags.
WITH versions AS (
    SELECT *, 0 AS item_seq FROM invoice_items
    UNION ALL BY NAME
    SELECT * FROM fed_items
)
SELECT invoice_id, sales_id, patient_id, invoice_date, item_total, plan_sub_category_name, request_day, item_seq AS seq,
    coalesce(nullif(regexp_extract(patient_species, '^\s*(Canine|Feline)\s*$', 1), ''), 'Others') AS species_group,
    (SELECT arg_min(category, priority) FROM category_rules
     WHERE regexp_matches(lower(coalesce(plan_category_name, '')), pattern)) AS std_category
FROM versions
