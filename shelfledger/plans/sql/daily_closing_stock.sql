WITH active AS (
    SELECT record_key, posted_ts::DATE AS stock_day, on_hand, reserved, in_transit, version,
           count(*) OVER (PARTITION BY record_key, stock_day) AS events
    FROM stock_history
    QUALIFY row_number() OVER (PARTITION BY record_key, stock_day ORDER BY seq DESC) = 1
), calendar AS (
    SELECT record_key,
           unnest(generate_series(first_day, (SELECT now_ts FROM log_end), INTERVAL 1 DAY))::DATE AS stock_day
    FROM (SELECT record_key, min(stock_day) AS first_day FROM active GROUP BY record_key)
)
SELECT c.record_key, c.stock_day, on_hand, reserved, in_transit, version,
       if(a.stock_day = c.stock_day, events, 0) AS events
FROM calendar c ASOF JOIN active a ON a.record_key = c.record_key AND a.stock_day <= c.stock_day
