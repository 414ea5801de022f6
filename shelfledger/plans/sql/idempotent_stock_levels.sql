SELECT once.*, every_copy.version - once.version AS dropped_events,
       every_copy.on_hand - once.on_hand AS on_hand_drift, every_copy.reserved - once.reserved AS reserved_drift
FROM stock_levels[valid_events := dedup_events] once
JOIN stock_levels every_copy USING (record_key)
