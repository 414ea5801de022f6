SELECT source_system, event_type,
       CASE source_system WHEN 'WMS' THEN event_type IN ('RECEIPT', 'TRANSFER_IN', 'TRANSFER_OUT', 'ADJUSTMENT')
                          WHEN 'POS' THEN event_type IN ('SALE', 'RETURN')
                          WHEN 'ECOMMERCE' THEN event_type IN ('RESERVATION', 'RELEASE', 'FULFILLMENT')
                          ELSE false END AS in_family,
       count(*) AS events, count(*) FILTER (quantity_delta IS NULL) AS missing_quantity,
       count(*) FILTER (quantity_delta = 0) AS zero_quantity, count(*) FILTER (event_ts IS NULL) AS missing_time,
       count(*) FILTER (event_type IN ('RECEIPT', 'RETURN', 'TRANSFER_IN') AND quantity_delta < 0
                        OR event_type IN ('SALE', 'TRANSFER_OUT') AND quantity_delta > 0) AS wrong_sign,
       count(*) FILTER (site_no IS NULL) AS unlisted_location
FROM canonical_events LEFT JOIN locations USING (location_id)
WHERE reject_reason IS NULL
GROUP BY source_system, event_type
