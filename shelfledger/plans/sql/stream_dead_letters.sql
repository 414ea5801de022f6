SELECT seq, d.record_key, payload, d.ingest_ts, coalesce(reject_reason, status) AS reject_reason
FROM decoded_events d
JOIN event_messages USING (seq)
LEFT JOIN dlq_events[inventory_events := decoded_log] USING (seq)
WHERE status != 'ok' OR reject_reason IS NOT NULL
