SELECT record_key, sku, location_id, available_to_sell FROM stock_levels
