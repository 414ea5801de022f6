SELECT * EXCLUDE (reject_reason)
FROM canonical_events
WHERE ingest_ts >= (SELECT now_ts FROM log_end) - INTERVAL 30 DAYS
