SELECT seq, record_key, source_system, event_ts, lag(seq) OVER by_key AS previous_seq,
       epoch_us(lag(event_ts) OVER by_key) - epoch_us(event_ts) AS behind_micros,
       epoch_us(ingest_ts) - epoch_us(event_ts) AS delay_micros
FROM valid_events
WINDOW by_key AS (PARTITION BY record_key ORDER BY seq)
QUALIFY behind_micros > 0
