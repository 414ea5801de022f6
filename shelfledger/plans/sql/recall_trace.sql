WITH RECURSIVE exposures (sku, location_id, since, is_origin) AS (
    SELECT sku, arg_min(location_id, seq), arg_min(event_ts, seq), true
    FROM dedup_events WHERE event_type = 'RECEIPT' GROUP BY sku
    UNION
    SELECT sku, destination, arrived_ts, false
    FROM exposures JOIN transfer_links USING (sku)
    WHERE origin = location_id AND since <= sent_ts AND sent_ts <= arrived_ts
), exposed AS (
    SELECT sku, location_id, min(since) AS exposed_ts, bool_or(is_origin) AS is_origin FROM exposures GROUP BY ALL
)
SELECT sku, location_id, exposed_ts, is_origin,
       sum(if(event_type IN ('SALE', 'FULFILLMENT') AND event_ts >= exposed_ts, abs(quantity_delta), 0))::BIGINT
           AS units_sold_since
FROM exposed JOIN dedup_events USING (sku, location_id)
GROUP BY ALL
