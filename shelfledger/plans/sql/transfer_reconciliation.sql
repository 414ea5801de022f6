SELECT correlation_id, sku,
       arg_min(location_id, seq) FILTER (is_out) AS origin,
       arg_min(location_id, seq) FILTER (NOT is_out) AS destination,
       sum(if(is_out, abs(quantity_delta), 0))::BIGINT AS sent, sum(if(is_out, 0, quantity_delta))::BIGINT AS received,
       arg_min(event_ts, seq) FILTER (is_out) AS sent_ts, arg_min(event_ts, seq) FILTER (NOT is_out) AS arrived_ts,
       CASE WHEN NOT bool_or(is_out) THEN 'no_dispatch' WHEN bool_and(is_out) THEN 'open'
            WHEN received < sent THEN 'short' WHEN received > sent THEN 'over' ELSE 'matched' END AS status
FROM transfer_legs
GROUP BY correlation_id, sku
