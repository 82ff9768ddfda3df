SELECT client_id, first_name, last_name, count(DISTINCT invoice_id) AS total_visits
FROM pet_owners JOIN active_lines USING (client_id) GROUP BY ALL HAVING total_visits > 1
