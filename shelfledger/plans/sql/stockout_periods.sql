WITH numbered AS (
    SELECT *,
           count(*) FILTER (on_hand = 0 AND on_hand_before > 0) OVER (PARTITION BY record_key ORDER BY seq) AS stockout
    FROM ledger
)
SELECT record_key, min(seq) AS start_seq, min(posted_ts) AS start_ts, min(posted_ts) FILTER (on_hand > 0) AS end_ts,
       epoch_us(coalesce(end_ts, (SELECT now_ts FROM log_end))) - epoch_us(start_ts) AS duration_micros,
       sum(if(event_type IN ('SALE', 'RESERVATION'), on_hand - on_hand_before - d_on_hand, 0))::BIGINT AS unmet_units
FROM numbered
WHERE stockout > 0
GROUP BY record_key, stockout
