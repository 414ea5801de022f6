WITH purchases AS (
    SELECT correlation_id, sku, min(seq) AS sale_seq, arg_min(location_id, seq) AS sale_location_id,
           sum(abs(quantity_delta))::BIGINT AS sold_units
    FROM dedup_events
    WHERE event_type IN ('SALE', 'FULFILLMENT') AND regexp_matches(correlation_id, '[^<white space>]')
    GROUP BY correlation_id, sku
)
SELECT seq, record_key, quantity_delta AS returned_units, sale_seq, sale_location_id, sold_units,
       if(sale_seq IS NULL, NULL, sum(quantity_delta) OVER (PARTITION BY correlation_id, sku ORDER BY seq))::BIGINT
           AS returned_so_far,
       CASE WHEN NOT regexp_matches(coalesce(correlation_id, ''), '[^<white space>]') THEN 'no_reference'
            WHEN sale_seq IS NULL THEN 'no_sale'
            WHEN returned_so_far > sold_units THEN 'excess' ELSE 'matched' END AS status
FROM dedup_events LEFT JOIN purchases USING (correlation_id, sku)
WHERE event_type = 'RETURN'
