SELECT * EXCLUDE (log_partition, reject_reason)
         REPLACE (coalesce(quantity_delta, 0) AS quantity_delta, coalesce(event_ts, ingest_ts) AS event_ts)
FROM canonical_events
WHERE reject_reason IS NULL
