SELECT reminder_id, due_date, reminder_type, fed.client_id, patient_id, clinic_id, page_id
FROM current_reminders AS fed JOIN feed_pages USING (page_id)
UNION ALL BY NAME
SELECT * FROM recorded_reminders ANTI JOIN current_reminders USING (reminder_id)
