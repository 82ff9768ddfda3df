SELECT CASE WHEN regexp_full_match(plan_item_name, 'x-ray( x [23] views| print)?', 'i') THEN 'X-ray'
            WHEN regexp_matches(plan_item_name, 'ltrasound|fast', 'i') THEN 'Ultrasound'
            WHEN lower(plan_item_name) = 'laser therapy upto 5 mins' THEN 'Laser' END AS equipment,
    count(*) AS line_count, sum(quantity) AS units, sum(total) AS revenue
FROM active_lines WHERE equipment IS NOT NULL GROUP BY ALL
