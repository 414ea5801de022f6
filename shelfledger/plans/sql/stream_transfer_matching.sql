WITH legs AS (SELECT * FROM valid_events WHERE regexp_matches(correlation_id, '[^<white space>]'))
SELECT o.seq AS out_seq, i.seq AS in_seq, o.correlation_id, o.sku, o.location_id AS origin,
       i.location_id AS destination, abs(o.quantity_delta) AS sent, i.quantity_delta AS received
FROM legs o
LEFT JOIN legs i ON i.event_type = 'TRANSFER_IN' AND i.correlation_id = o.correlation_id AND i.sku = o.sku
                AND i.ingest_ts BETWEEN o.ingest_ts - INTERVAL 1 DAY AND o.ingest_ts + INTERVAL 7 DAYS
WHERE o.event_type = 'TRANSFER_OUT'
  AND (i.seq IS NOT NULL OR o.ingest_ts + INTERVAL 7 DAYS < (SELECT now_ts FROM log_end))
