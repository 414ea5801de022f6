WITH logs AS (
    SELECT 'canonical' AS log_name, 30 AS kept_days, ingest_ts AS ts FROM canonical_events
    UNION ALL SELECT 'dead_letters', 7, ingest_ts FROM dlq_events
    UNION ALL SELECT 'warehouse', 7, make_timestamp(epoch_us(received_ts)) FROM warehouse_feed
    UNION ALL SELECT 'store', 7, make_timestamp(epoch_us(received_ts)) FROM store_feed
    UNION ALL SELECT 'ecommerce', 7, make_timestamp(epoch_us(received_ts)) FROM ecommerce_feed
)
SELECT log_name, ts::DATE AS log_day, count(*) AS kept_rows, min(ts) AS oldest_ts
FROM logs
WHERE ts >= (SELECT now_ts FROM log_end) - to_days(kept_days)
GROUP BY ALL
