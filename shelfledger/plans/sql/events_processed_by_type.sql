SELECT event_type, count(seq) AS events, coalesce(sum(abs(quantity_delta)), 0)::BIGINT AS units,
       count(DISTINCT record_key) AS keys_touched
FROM event_types LEFT JOIN valid_events USING (event_type)
GROUP BY event_type
