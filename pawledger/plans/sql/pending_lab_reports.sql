SELECT lab_report_id, patient_name, client_name, plan_item_name, report_date
FROM lab_reports WHERE lower(status) = 'pending'
