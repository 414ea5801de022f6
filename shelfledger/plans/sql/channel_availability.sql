SELECT sku,
       sum(if(channel = 'warehouse', available_to_sell, 0))::BIGINT AS warehouse_units,
       sum(if(channel = 'store', available_to_sell, 0))::BIGINT AS store_units,
       sum(if(channel = 'online', available_to_sell, 0))::BIGINT AS online_units,
       sum(if(channel IN ('warehouse', 'store', 'online'), 0, available_to_sell))::BIGINT AS other_units,
       sum(reserved)::BIGINT AS reserved, sum(total_quantity)::BIGINT AS total_quantity,
       count(*) FILTER (available_to_sell = 0) AS empty_keys,
       first(location_id ORDER BY available_to_sell DESC, location_id) FILTER (available_to_sell > 0)
           AS best_location_id
FROM stock_levels LEFT JOIN locations USING (location_id)
GROUP BY sku
