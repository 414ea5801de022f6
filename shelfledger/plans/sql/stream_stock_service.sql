SELECT * FROM stock_levels[valid_events := accepted_messages]
