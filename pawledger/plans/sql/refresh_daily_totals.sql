SELECT * EXCLUDE (inserted) FROM load_date_range
