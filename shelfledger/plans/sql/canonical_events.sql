SELECT seq, log_partition, record_key, event_id, event_type, sku, location_id, quantity_delta, source_system,
       make_timestamp(epoch_us(event_ts)) AS event_ts, correlation_id, user_id, reason,
       make_timestamp(epoch_us(ingest_ts)) AS ingest_ts,
       CASE WHEN regexp_matches(event_id, '[^<white space>]') IS NOT TRUE THEN 'eventId'
            WHEN regexp_matches(sku, '[^<white space>]') IS NOT TRUE THEN 'sku'
            WHEN regexp_matches(location_id, '[^<white space>]') IS NOT TRUE THEN 'locationId'
            WHEN (event_type IN (SELECT * FROM event_types)) IS NOT TRUE THEN 'eventType'
            WHEN record_key IS NULL THEN 'key' END AS reject_reason
FROM inventory_events
