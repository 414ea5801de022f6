SELECT ['location', 'region', 'channel', 'total'][1 + bit_count(grouping(channel, region, location_id))] AS grain,
       channel, region, location_id, count(*) AS stock_keys, count(*) FILTER (on_hand = 0) AS empty_keys,
       count(DISTINCT sku) AS skus, coalesce(sum(on_hand), 0)::BIGINT AS on_hand,
       coalesce(sum(reserved), 0)::BIGINT AS reserved, coalesce(sum(in_transit), 0)::BIGINT AS in_transit
FROM (SELECT * FROM stock_levels LEFT JOIN locations USING (location_id))
GROUP BY ROLLUP (channel, region, location_id)
