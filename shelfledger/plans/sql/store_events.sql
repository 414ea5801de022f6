WITH lines AS (
    SELECT * EXCLUDE (ticket_lines), unnest(ticket_lines) AS line, generate_subscripts(ticket_lines, 1) AS line_no
    FROM (SELECT DISTINCT * FROM store_feed)
)
SELECT 'POS-' || ticket_id || '-' || line_no AS event_id,
       CASE ticket_kind WHEN 'sale' THEN 'SALE' WHEN 'return' THEN 'RETURN' END AS event_type,
       line.sku AS sku, location_id,
       abs(coalesce(line.units, 0)) * if(ticket_kind = 'sale', -1, 1) AS quantity_delta,
       'POS' AS source_system, make_timestamp(epoch_us(coalesce(sold_ts, received_ts))) AS event_ts,
       basket_ref AS correlation_id, cashier_id AS user_id, NULL::VARCHAR AS reason,
       make_timestamp(epoch_us(received_ts)) AS ingest_ts
FROM lines LEFT JOIN locations USING (site_no)
