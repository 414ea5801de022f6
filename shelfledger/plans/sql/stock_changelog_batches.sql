SELECT record_key, time_bucket(INTERVAL 10 MINUTES, posted_ts) AS interval_start,
       on_hand, reserved, in_transit, last_updated, version,
       count(*) OVER (PARTITION BY record_key, interval_start) AS events
FROM stock_history
QUALIFY row_number() OVER (PARTITION BY record_key, interval_start ORDER BY seq DESC) = 1
