SELECT * EXCLUDE (log_partition, reject_reason)
         REPLACE (sku || ':' || location_id AS record_key, coalesce(quantity_delta, 0) AS quantity_delta,
                  coalesce(event_ts, ingest_ts) AS event_ts),
       record_key AS sent_key
FROM canonical_events
WHERE reject_reason IS NULL OR reject_reason = 'key'
