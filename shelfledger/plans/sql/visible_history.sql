-- Of the levels that a key posted at one instant, the last.
SELECT * FROM stock_history QUALIFY row_number() OVER (PARTITION BY record_key, posted_ts ORDER BY seq DESC) = 1
