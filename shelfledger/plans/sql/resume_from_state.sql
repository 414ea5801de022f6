WITH pending AS (
    SELECT record_key, arg_min(sku, seq) AS first_sku, arg_min(location_id, seq) AS first_location_id,
           list(d_on_hand ORDER BY seq) AS d1, list(d_reserved ORDER BY seq) AS d2,
           list(d_in_transit ORDER BY seq) AS d3, arg_max(event_ts, seq) AS last_ts, count(*) AS events
    FROM movements
    GROUP BY record_key
), applied AS (
    SELECT record_key,
           if(version IS NULL, first_sku, sku) AS sku,
           if(version IS NULL, first_location_id, location_id) AS location_id,
           list_reduce(list_concat([coalesce(on_hand, 0)], d1), lambda x, d: greatest(x + d, 0)) AS on_hand,
           list_reduce(list_concat([coalesce(reserved, 0)], d2), lambda x, d: greatest(x + d, 0)) AS reserved,
           list_reduce(list_concat([coalesce(in_transit, 0)], d3), lambda x, d: greatest(x + d, 0)) AS in_transit,
           coalesce(last_ts, last_updated) AS last_updated,
           coalesce(version, 0) + coalesce(events, 0) AS version
    FROM stored_levels FULL JOIN pending USING (record_key)
)
SELECT *, greatest(on_hand, 0) AS available_to_sell, on_hand + in_transit AS total_quantity FROM applied
