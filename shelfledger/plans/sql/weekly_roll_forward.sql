SELECT record_key, date_trunc('week', posted_ts)::DATE AS week_start, arg_min(on_hand_before, seq) AS opening,
       sum(if(event_type = 'RECEIPT', d_on_hand, 0))::BIGINT AS received,
       sum(if(event_type IN ('TRANSFER_IN', 'TRANSFER_OUT'), d_on_hand, 0))::BIGINT AS transferred,
       sum(if(event_type = 'SALE', d_on_hand, 0))::BIGINT AS sold,
       sum(if(event_type = 'RETURN', d_on_hand, 0))::BIGINT AS returned,
       sum(if(event_type = 'ADJUSTMENT', d_on_hand, 0))::BIGINT AS adjusted,
       sum(if(event_type IN ('RESERVATION', 'RELEASE'), d_on_hand, 0))::BIGINT AS held,
       sum(on_hand - on_hand_before - d_on_hand)::BIGINT AS clamped, arg_max(on_hand, seq) AS closing
FROM ledger
GROUP BY ALL
