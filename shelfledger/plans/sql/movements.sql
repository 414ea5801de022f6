-- The valid events with what they ask of each counter.
SELECT *,
       CASE WHEN event_type IN ('RECEIPT', 'RETURN', 'ADJUSTMENT', 'TRANSFER_IN') THEN quantity_delta
            WHEN event_type IN ('SALE', 'TRANSFER_OUT', 'RESERVATION') THEN -abs(quantity_delta)
            WHEN event_type = 'RELEASE' THEN abs(quantity_delta)
            ELSE 0 END AS d_on_hand,
       CASE WHEN event_type = 'RESERVATION' THEN abs(quantity_delta)
            WHEN event_type IN ('RELEASE', 'FULFILLMENT') THEN -abs(quantity_delta)
            ELSE 0 END AS d_reserved,
       if(event_type = 'TRANSFER_IN', -quantity_delta, 0) AS d_in_transit
FROM valid_events
