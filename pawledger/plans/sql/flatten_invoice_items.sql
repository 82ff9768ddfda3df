SELECT * EXCLUDE (request_day, item_seq, plan_item_id, plan_item_name, quantity) FROM fed_items
