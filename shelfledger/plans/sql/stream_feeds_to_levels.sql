SELECT * FROM stock_levels[valid_events := feed_log]
