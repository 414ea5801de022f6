WITH timed AS (
    SELECT seq, record_key, epoch_us(coalesce(event_ts, ingest_ts)) // 1000 AS record_ms,
           event_ts IS NOT NULL AS from_sender
    FROM canonical_events
    WHERE reject_reason IS NULL AND epoch_us(coalesce(event_ts, ingest_ts)) >= 0
)
SELECT *, max(record_ms) OVER (PARTITION BY record_key ORDER BY seq) AS key_time_ms FROM timed
