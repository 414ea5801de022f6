WITH placed AS (
    SELECT sku, quantity_delta,
           time_bucket(INTERVAL 6 HOURS, event_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM valid_events
    WHERE event_type IN ('SALE', 'FULFILLMENT')
      AND event_ts BETWEEN ingest_ts - INTERVAL 48 HOURS AND ingest_ts + INTERVAL 1 HOUR
)
SELECT sku, window_start, count(*) AS events, sum(abs(quantity_delta))::BIGINT AS units FROM placed GROUP BY ALL
