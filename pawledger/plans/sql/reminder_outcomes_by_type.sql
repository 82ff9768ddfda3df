SELECT reminder_type, count(*) AS reminders, count(*) FILTER (outcome = 'visited') AS visited,
    count(*) FILTER (outcome = 'open') AS open, count(*) FILTER (outcome = 'missed') AS missed,
    max(type_closed) AS closed, max(type_visit_rate) AS visit_rate
FROM reminder_follow_up GROUP BY reminder_type
