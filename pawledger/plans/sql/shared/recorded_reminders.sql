-- The latest version of every reminder in the exported history.
SELECT * EXCLUDE (id) FROM reminder_history QUALIFY id = max(id) OVER (PARTITION BY reminder_id)
