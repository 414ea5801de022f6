SELECT *, abs(quantity_delta) AS units
FROM valid_events
WHERE event_type IN ('RESERVATION', 'RELEASE', 'FULFILLMENT') AND regexp_matches(correlation_id, '[^<white space>]')
