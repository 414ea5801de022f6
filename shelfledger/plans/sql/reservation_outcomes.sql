SELECT correlation_id, record_key,
       sum(if(event_type = 'RESERVATION', units, 0))::BIGINT AS reserved_units,
       sum(if(event_type = 'RELEASE', units, 0))::BIGINT AS released_units,
       sum(if(event_type = 'FULFILLMENT', units, 0))::BIGINT AS fulfilled_units,
       greatest(0, reserved_units - released_units - fulfilled_units) AS open_units,
       min(event_ts) FILTER (event_type = 'RESERVATION') AS reserved_ts,
       CASE WHEN NOT bool_or(event_type = 'RESERVATION') THEN 'orphan' WHEN open_units > 0 THEN 'open'
            WHEN released_units + fulfilled_units > reserved_units THEN 'overdrawn'
            WHEN released_units = 0 THEN 'fulfilled' WHEN fulfilled_units = 0 THEN 'released'
            ELSE 'mixed' END AS outcome
FROM reservation_moves
GROUP BY correlation_id, record_key
