SELECT delivery_id,
       if(regexp_matches(notice_id, '[^<white space>]'), 'ECOMMERCE-' || notice_id, NULL) AS event_id,
       CASE order_status WHEN 'reserved' THEN 'RESERVATION' WHEN 'shipped' THEN 'FULFILLMENT'
                         WHEN 'expired' THEN 'RELEASE' WHEN 'cancelled' THEN 'RELEASE'
                         WHEN 'returned' THEN 'RETURN' END AS event_type,
       item.sku AS sku, 'ONLINE' AS location_id,
       abs(coalesce(item.units, 0)) * if(order_status IN ('reserved', 'shipped'), -1, 1) AS quantity_delta,
       'ECOMMERCE' AS source_system, coalesce(iso_ts, make_timestamp(epoch_us(received_ts))) AS event_ts,
       order_ref AS correlation_id, customer_ref AS user_id,
       if(order_status IN ('expired', 'cancelled'), order_status, NULL) AS reason,
       make_timestamp(epoch_us(received_ts)) AS ingest_ts
FROM ecommerce_feed LEFT JOIN readings[texts := notice_texts] ON text = occurred_at
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY notice_id ORDER BY received_ts, delivery_id) = 1
