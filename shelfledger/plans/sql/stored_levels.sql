SELECT record_key, sku, location_id, on_hand, reserved, in_transit,
       make_timestamp(epoch_us(last_updated)) AS last_updated, version
FROM stock_snapshot
