SELECT patient_species, count(DISTINCT invoice_id) AS visits FROM active_lines GROUP BY ALL
