-- The decoded messages in the shape of the event log.
SELECT * EXCLUDE (status), 0 AS log_partition FROM decoded_events WHERE status = 'ok'
