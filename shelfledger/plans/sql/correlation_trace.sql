SELECT seq, correlation_id, row_number() OVER trace AS step,
       count(*) OVER (PARTITION BY correlation_id) AS trace_length,
       record_key, event_type, quantity_delta, lag(seq) OVER trace AS previous_seq,
       epoch_us(event_ts) - epoch_us(lag(event_ts) OVER trace) AS gap_micros
FROM valid_events
WHERE regexp_matches(correlation_id, '[^<white space>]')
WINDOW trace AS (PARTITION BY correlation_id ORDER BY seq)
