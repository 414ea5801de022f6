SELECT 'WMS-' || movement_id AS event_id,
       CASE movement_code WHEN 'GR' THEN 'RECEIPT' WHEN 'TI' THEN 'TRANSFER_IN'
                          WHEN 'TO' THEN 'TRANSFER_OUT' WHEN 'AJ' THEN 'ADJUSTMENT' END AS event_type,
       translate(trim(item_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sku,
       location_id,
       coalesce(packs, 0) * coalesce(pack_size, 1) * if(movement_code = 'TO', -1, 1) AS quantity_delta,
       'WMS' AS source_system,
       coalesce(if(regexp_full_match(moved_at, '\d{14}') AND moved_at >= '0001',
                   try_strptime(moved_at, '%Y%m%d%H%M%S'), NULL),
                make_timestamp(epoch_us(received_ts))) AS event_ts,
       document_no AS correlation_id, operator_id AS user_id, note AS reason,
       make_timestamp(epoch_us(received_ts)) AS ingest_ts
FROM (SELECT DISTINCT * FROM warehouse_feed) LEFT JOIN locations USING (site_no)
