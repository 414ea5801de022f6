SELECT max(ingest_ts) AS now_ts FROM canonical_events
