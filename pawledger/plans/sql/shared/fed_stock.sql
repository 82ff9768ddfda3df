-- The records of every stock snapshot.
WITH records AS (
    SELECT *, json_extract(record, '$.Stock.PlanItemDetails.PlanItem') AS plan_item
    FROM page_records WHERE entity = 'stock'
)
SELECT page_id, record_pos, request_day, seq,
    request_day = (SELECT max(request_day) FROM feed_pages WHERE entity = 'stock') AS is_latest,
    coalesce(record ->> '$.Stock.StockID', record ->> '$.StockID') AS stock_id,
    coalesce(record ->> '$.Stock.StockName', record ->> '$.StockName') AS stock_name,
    stock_id IS NOT NULL AND stock_name IS NOT NULL AS is_named,
    record ->> '$.Clinic.ClinicID' AS clinic_id,
    record ->> '$.Clinic.ClinicName' AS clinic_name,
    plan_item ->> '$.PlanItemID' AS plan_item_id,
    plan_item ->> '$.PlanCategory.PlanCategoryName' AS plan_category_name,
    plan_item ->> '$.PlanSubCategory.PlanSubCategoryName' AS plan_sub_category_name,
    coalesce(TRY_CAST(regexp_extract(record ->> '$.OnhandQty',
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DECIMAL(14, 4)), 0) AS onhand_qty,
    coalesce(TRY_CAST(regexp_extract(record ->> '$.ThresholdQty',
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DECIMAL(14, 4)), 0) AS threshold_qty,
    coalesce(TRY_CAST(regexp_extract(coalesce(record ->> '$.PurchaseCost', plan_item ->> '$.CostPrice'),
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DECIMAL(14, 2)), 0) AS purchase_cost
FROM records
