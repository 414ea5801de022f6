SELECT record_key, seq, payload, make_timestamp(epoch_us(published_ts)) AS published_ts
FROM stock_level_log
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) = 1 AND payload IS NOT NULL
