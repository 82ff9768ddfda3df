-- The appointments whose reason names an ailment.
SELECT *, CASE
    WHEN reason_for_visit_name ILIKE '%skin%' THEN 'Skin issues'
    WHEN reason_for_visit_name ILIKE '%vomit%' THEN 'Vomiting'
    WHEN reason_for_visit_name ILIKE '%limp%' THEN 'Limping/leg'
    WHEN reason_for_visit_name ILIKE '%not doing well%' THEN 'Not doing well'
    WHEN reason_for_visit_name ILIKE '%ear%' THEN 'Ear issues'
    WHEN reason_for_visit_name ILIKE '%not eat%' THEN 'Not eating'
    WHEN reason_for_visit_name ILIKE '%diarr%' THEN 'Diarrhea'
    WHEN reason_for_visit_name ILIKE '%fever%' THEN 'Fever' END AS condition_group
FROM appointments WHERE condition_group IS NOT NULL
