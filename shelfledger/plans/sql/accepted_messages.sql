SELECT * FROM valid_events[inventory_events := decoded_log]
