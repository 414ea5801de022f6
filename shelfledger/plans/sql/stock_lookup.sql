SELECT lookup_id, r.sku || ':' || r.location_id AS record_key, version IS NOT NULL AS found,
       available_to_sell, reserved, total_quantity, version,
       (available_to_sell >= coalesce(wanted_qty, 1)) IS TRUE AS can_fill
FROM stock_lookups r LEFT JOIN stock_levels l ON l.record_key = r.sku || ':' || r.location_id
