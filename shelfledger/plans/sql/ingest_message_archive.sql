WITH outcomes AS (
    SELECT ingest_ts, event_type AS outcome, true AS accepted, seq, quantity_delta FROM accepted_messages
    UNION ALL SELECT ingest_ts, reject_reason, false, seq, NULL FROM stream_dead_letters
)
SELECT ingest_ts::DATE AS ingest_day, outcome, accepted, count(*) AS messages, min(seq) AS first_seq,
       max(seq) AS last_seq, sum(quantity_delta)::BIGINT AS net_quantity
FROM outcomes
GROUP BY ALL
