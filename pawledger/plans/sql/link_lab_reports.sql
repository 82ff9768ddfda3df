SELECT lab_report_id, id AS line_id, reports.sales_id, status, invoice_id, invoice_date, cancelled, total
FROM lab_reports AS reports
LEFT JOIN invoice_lines ON invoice_lines.sales_id = nullif(reports.sales_id, '')
