SELECT patient_species, condition_group, count(DISTINCT appointment_id) AS visits
FROM ailment_visits JOIN invoice_lines USING (patient_id) WHERE patient_species <> '' GROUP BY ALL
