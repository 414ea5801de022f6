SELECT * EXCLUDE (log_partition) FROM canonical_events WHERE reject_reason IS NOT NULL
