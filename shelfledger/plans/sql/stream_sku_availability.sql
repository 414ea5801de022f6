SELECT sku, sum(available_to_sell)::BIGINT AS available_to_sell, sum(reserved)::BIGINT AS reserved,
       sum(total_quantity)::BIGINT AS total_quantity, count(*) AS stock_keys,
       count(*) FILTER (on_hand > 0) AS keys_in_stock
FROM stock_levels
GROUP BY sku
