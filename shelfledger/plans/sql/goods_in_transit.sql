WITH in_effect AS (
    SELECT correlation_id, sku, if(is_out, abs(quantity_delta), -quantity_delta) AS change,
           unnest(generate_series(ingest_ts::DATE, (SELECT now_ts FROM log_end), INTERVAL 1 DAY))::DATE AS stock_day
    FROM transfer_legs
), balances AS (
    SELECT correlation_id, sku, stock_day, sum(change) AS open_units FROM in_effect GROUP BY ALL
)
SELECT sku, stock_day, sum(open_units)::BIGINT AS units, count(*) AS open_transfers
FROM balances
WHERE open_units > 0
GROUP BY sku, stock_day
