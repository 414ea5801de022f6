SELECT sku || ':' || location_id AS record_key, *
FROM (SELECT * FROM warehouse_events
      UNION ALL SELECT * FROM store_events
      UNION ALL SELECT * EXCLUDE (delivery_id) FROM ecommerce_events)
