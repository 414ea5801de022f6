SELECT record_key, by_clock.on_hand, by_clock.reserved, by_clock.in_transit,
       by_arrival.on_hand - by_clock.on_hand AS on_hand_drift,
       by_arrival.reserved - by_clock.reserved AS reserved_drift,
       by_arrival.in_transit - by_clock.in_transit AS in_transit_drift,
       displaced_events
FROM stock_levels[valid_events := events_by_clock] by_clock
JOIN stock_levels by_arrival USING (record_key)
JOIN (SELECT record_key, count(*) FILTER (seq != arrival_rank) AS displaced_events
      FROM events_by_clock GROUP BY record_key) USING (record_key)
