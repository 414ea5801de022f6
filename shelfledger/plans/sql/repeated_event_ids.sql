SELECT event_id, count(*) AS copies,
       count(DISTINCT (record_key, event_type, sku, location_id, quantity_delta)) AS variants,
       variants > 1 AS conflicting, min(seq) AS first_seq, max(seq) AS last_seq,
       epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts)) AS span_micros
FROM valid_events
GROUP BY event_id
HAVING copies > 1
