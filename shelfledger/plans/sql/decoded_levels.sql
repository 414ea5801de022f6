WITH converted AS (
    SELECT * FROM readings[texts := level_texts]
), readable AS (
    SELECT seq, body ->> 'sku' AS sku, body ->> 'locationId' AS location_id, coalesce(a.number, 0) AS on_hand,
           coalesce(b.number, 0) AS reserved, coalesce(c.number, 0) AS in_transit, t.any_ts AS last_updated,
           coalesce(v.number, 0) AS version, greatest(on_hand, 0) AS available_to_sell,
           try(on_hand + in_transit) AS total_quantity
    FROM level_properties
    LEFT JOIN converted a ON a.text = number_texts[1]
    LEFT JOIN converted b ON b.text = number_texts[2]
    LEFT JOIN converted c ON c.text = number_texts[3]
    LEFT JOIN converted v ON v.text = number_texts[4]
    LEFT JOIN converted t ON t.text = time_text
    WHERE body IS NOT NULL
      AND list_count(number_texts) = list_count([a.number, b.number, c.number, v.number])
      AND (time_text IS NULL OR t.any_ts IS NOT NULL)
)
SELECT seq, record_key, readable.* EXCLUDE (seq),
       CASE WHEN payload IS NULL THEN 'tombstone' WHEN version IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       make_timestamp(epoch_us(published_ts)) AS published_ts
FROM stock_level_log LEFT JOIN readable USING (seq)
