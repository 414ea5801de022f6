WITH gaps AS (
    SELECT source_system, location_id, ingest_ts AS silent_from,
           lead(ingest_ts) OVER (PARTITION BY source_system, location_id ORDER BY ingest_ts) AS silent_until
    FROM valid_events
    WHERE source_system IS NOT NULL
), measured AS (
    SELECT *, epoch_us(coalesce(silent_until, (SELECT now_ts FROM log_end))) - epoch_us(silent_from) AS silent_micros
    FROM gaps
)
SELECT * FROM measured WHERE silent_micros > epoch_us(INTERVAL 12 HOURS)
