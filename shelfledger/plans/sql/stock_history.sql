SELECT seq, record_key, first_value(sku) OVER so_far AS sku, first_value(location_id) OVER so_far AS location_id,
       on_hand, reserved, in_transit, event_ts AS last_updated, version, posted_ts
FROM ledger
WINDOW so_far AS (PARTITION BY record_key ORDER BY seq)
