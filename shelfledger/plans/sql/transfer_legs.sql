SELECT *, event_type = 'TRANSFER_OUT' AS is_out
FROM dedup_events
WHERE event_type IN ('TRANSFER_OUT', 'TRANSFER_IN') AND regexp_matches(correlation_id, '[^<white space>]')
