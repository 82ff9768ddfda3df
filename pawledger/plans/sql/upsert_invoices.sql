SELECT * EXCLUDE (request_day, seq) FROM invoice_versions QUALIFY seq = max(seq) OVER (PARTITION BY invoice_id)
