SELECT * EXCLUDE (page_id) FROM current_reminders WHERE due_date BETWEEN '2026-06-30' AND '2026-07-07'
