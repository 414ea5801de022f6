WITH converted AS (
    SELECT * FROM readings[texts := event_texts]
), readable AS (
    SELECT seq, body ->> 'eventId' AS event_id,
           if((body ->> 'eventType') IN (SELECT * FROM event_types), body ->> 'eventType', NULL) AS event_type,
           body ->> 'sku' AS sku, body ->> 'locationId' AS location_id, coalesce(q.number, 0) AS quantity_delta,
           body ->> 'sourceSystem' AS source_system,
           coalesce(t.any_ts, make_timestamp(epoch_us(ingest_ts))) AS event_ts,
           body ->> 'correlationId' AS correlation_id, body ->> 'userId' AS user_id, body ->> 'reason' AS reason
    FROM event_properties
    LEFT JOIN converted q ON q.text = quantity_text
    LEFT JOIN converted t ON t.text = time_text
    WHERE body IS NOT NULL
      AND (quantity_text IS NULL OR q.number IS NOT NULL)
      AND (time_text IS NULL OR t.any_ts IS NOT NULL)
)
SELECT seq, record_key,
       CASE WHEN payload IS NULL THEN 'null' WHEN quantity_delta IS NULL THEN 'decode' ELSE 'ok' END AS status,
       readable.* EXCLUDE (seq), make_timestamp(epoch_us(ingest_ts)) AS ingest_ts
FROM event_messages LEFT JOIN readable USING (seq)
