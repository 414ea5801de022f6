SELECT record_key, sku, location_id, total_quantity FROM stock_levels
