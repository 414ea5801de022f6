SELECT record_key, sku, location_id, on_hand, reserved, in_transit, last_updated, version
FROM decoded_levels
WHERE status != 'unreadable'
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) = 1 AND status = 'ok'
