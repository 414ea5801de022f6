-- Applies each key's events one by one.
SELECT record_key, arg_min(sku, seq) AS sku, arg_min(location_id, seq) AS location_id,
       list_reduce(list(d_on_hand ORDER BY seq), lambda x, d: greatest(x + d, 0), 0::BIGINT) AS on_hand,
       list_reduce(list(d_reserved ORDER BY seq), lambda x, d: greatest(x + d, 0), 0::BIGINT) AS reserved,
       list_reduce(list(d_in_transit ORDER BY seq), lambda x, d: greatest(x + d, 0), 0::BIGINT) AS in_transit,
       arg_max(event_ts, seq) AS last_updated, count(*) AS version,
       on_hand AS available_to_sell, on_hand + in_transit AS total_quantity
FROM movements
GROUP BY record_key
