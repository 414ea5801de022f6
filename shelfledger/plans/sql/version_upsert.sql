WITH offers AS (
    SELECT record_key, sku, location_id, on_hand, reserved, in_transit, last_updated, version
    FROM decoded_levels
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY version DESC, seq) = 1
), merged AS (
    SELECT o.*, if(s.version IS NULL, 'inserted', 'updated') AS action
    FROM offers o LEFT JOIN stored_levels s USING (record_key)
    WHERE s.version IS NULL OR o.version > s.version
    UNION ALL
    SELECT s.*, if(o.version IS NULL, 'untouched', 'stale')
    FROM stored_levels s LEFT JOIN offers o USING (record_key)
    WHERE o.version IS NULL OR o.version <= s.version
)
SELECT * EXCLUDE (action), greatest(on_hand, 0) AS available_to_sell, on_hand + in_transit AS total_quantity, action
FROM merged
