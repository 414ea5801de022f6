SELECT seq, event_id, record_key, e.sku || ':' || e.location_id AS expected_key,
       l.sku AS level_sku, l.location_id AS level_location_id,
       expected_key IN (SELECT record_key FROM valid_events) AS expected_key_exists
FROM valid_events e JOIN stock_levels l USING (record_key)
WHERE record_key != expected_key
