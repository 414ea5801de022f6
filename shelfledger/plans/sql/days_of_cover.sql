WITH outflows AS (
    SELECT record_key, sum(abs(quantity_delta))::BIGINT AS units
    FROM dedup_events
    WHERE event_type IN ('SALE', 'FULFILLMENT', 'TRANSFER_OUT')
      AND ingest_ts > (SELECT now_ts FROM log_end) - INTERVAL 28 DAYS
    GROUP BY record_key
)
SELECT record_key, available_to_sell, coalesce(units, 0) AS outflow,
       available_to_sell::DOUBLE * 28 / nullif(units, 0) AS cover_days,
       CASE WHEN available_to_sell = 0 THEN 'out' WHEN outflow = 0 THEN 'dead'
            WHEN cover_days < 7 THEN 'low' ELSE 'ok' END AS status
FROM stock_levels LEFT JOIN outflows USING (record_key)
