-- Every fetched version of every item of a usable invoice.
WITH patient_lists AS (
    SELECT *, CASE WHEN len(json_keys(patients)) > 0 THEN [patients] ELSE json_extract(patients, '$[*]') END AS listed
    FROM fed_invoices WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL
), per_patient AS (
    SELECT * EXCLUDE (listed), generate_subscripts(listed, 1) AS patient_pos, unnest(listed) AS patient
    FROM patient_lists
), item_lists AS (
    SELECT *, CASE WHEN len(json_keys(patient, '$.Items.Item')) > 0 THEN [json_extract(patient, '$.Items.Item')]
                   ELSE json_extract(patient, '$.Items.Item[*]') END AS listed
    FROM per_patient
), per_item AS (
    SELECT * EXCLUDE (listed), generate_subscripts(listed, 1) AS item_pos, unnest(listed) AS item FROM item_lists
)
SELECT page_id, record_pos, CAST(patient_pos AS INTEGER) AS patient_pos, CAST(item_pos AS INTEGER) AS item_pos,
    invoice_id, invoice_date,
    coalesce(item ->> '$.SalesID', item ->> '$.ItemID', '') AS sales_id,
    coalesce(patient ->> '$.PatientId', '') AS patient_id,
    coalesce(TRY_CAST(regexp_extract(coalesce(item ->> '$.Total', item ->> '$.ItemAmount'),
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DECIMAL(14, 2)), 0) AS item_total,
    coalesce(patient ->> '$.PatientSpecies', patient ->> '$.Species.SpeciesName') AS patient_species,
    item ->> '$.PlanItem.PlanCategory.PlanCategoryName' AS plan_category_name,
    item ->> '$.PlanItem.PlanSubCategory.PlanSubCategoryName' AS plan_sub_category_name,
    item ->> '$.PlanItem.PlanItemID' AS plan_item_id,
    item ->> '$.PlanItem.PlanItemName' AS plan_item_name,
    coalesce(TRY_CAST(regexp_extract(item ->> '$.Quantity',
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DECIMAL(14, 4)), 0) AS quantity,
    request_day, row_number() OVER (ORDER BY seq, patient_pos, item_pos) AS item_seq
FROM per_item
