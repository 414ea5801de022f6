WITH lags AS (
    SELECT *, if(reject_reason IS NULL, epoch_us(ingest_ts) - epoch_us(event_ts), NULL) AS lag_micros
    FROM canonical_events
)
SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS received, count(*) - count(reject_reason) AS processed,
       count(reject_reason) AS rejected, count(*) FILTER (lag_micros > epoch_us(INTERVAL 1 HOUR)) AS late,
       max(lag_micros) AS max_lag_micros
FROM lags
GROUP BY hour_start
