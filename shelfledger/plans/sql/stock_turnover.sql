WITH held AS (
    SELECT *, epoch_us(coalesce(lead(posted_ts) OVER (PARTITION BY record_key ORDER BY seq),
                                (SELECT now_ts FROM log_end)))
              - epoch_us(posted_ts) AS micros
    FROM ledger
)
SELECT record_key, sum(on_hand::HUGEINT * micros) / nullif(sum(micros), 0) AS average_on_hand,
       sum(if(on_hand > 0, micros, 0)) / nullif(sum(micros), 0) AS in_stock_share,
       sum(if(event_type IN ('SALE', 'FULFILLMENT'), abs(quantity_delta), 0))::BIGINT AS units_sold,
       units_sold / nullif(average_on_hand, 0) AS turnover
FROM held
GROUP BY record_key
