SELECT condition_group, count(*) AS visits FROM ailment_visits
WHERE patient_id IN (SELECT patient_id FROM invoice_lines WHERE lower(patient_species) = 'canine')
GROUP BY ALL
