SELECT record_key, posted_ts::DATE AS stock_day, count(*) AS events,
       sum(d_on_hand)::BIGINT AS on_hand_net,
       list_reduce(list(d_on_hand ORDER BY seq), lambda x, d: greatest(x + d, 0), 0::BIGINT) AS on_hand_floor,
       sum(d_reserved)::BIGINT AS reserved_net,
       list_reduce(list(d_reserved ORDER BY seq), lambda x, d: greatest(x + d, 0), 0::BIGINT) AS reserved_floor,
       sum(d_in_transit)::BIGINT AS in_transit_net,
       list_reduce(list(d_in_transit ORDER BY seq), lambda x, d: greatest(x + d, 0), 0::BIGINT) AS in_transit_floor
FROM ledger
GROUP BY record_key, stock_day
