-- The valid events (kind 0), followed by the repairs, the timeout releases and the count adjustments.
WITH every_kind AS (
    SELECT 0 AS kind, seq AS place, * EXCLUDE (seq) FROM valid_events
    UNION ALL BY NAME
    SELECT 1 AS kind, seq AS place, mended.record_key, mended.event_type, coalesce(quantity_delta, 0) AS quantity_delta,
           coalesce(event_ts, ingest_ts) AS event_ts
    FROM dead_letter_repair mended JOIN dlq_events USING (seq) WHERE outcome = 'repaired'
    UNION ALL BY NAME
    SELECT 2 AS kind, epoch_us(deadline) AS place, record_key, 'RELEASE' AS event_type, release_units AS quantity_delta,
           deadline AS event_ts
    FROM stream_reservation_timeouts
    UNION ALL BY NAME
    SELECT DISTINCT 3 AS kind, 0 AS place, record_key, 'ADJUSTMENT' AS event_type, adjustment AS quantity_delta,
           make_timestamp(epoch_us(counted_ts)) AS event_ts
    FROM cycle_count_adjustments JOIN stock_counts USING (count_id) WHERE adjustment != 0
)
SELECT row_number() OVER (ORDER BY kind, place) AS seq, * FROM every_kind
