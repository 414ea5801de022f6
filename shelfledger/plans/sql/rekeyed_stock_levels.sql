SELECT *
FROM stock_levels[valid_events := keyed_events]
JOIN (SELECT record_key, count(*) FILTER (sent_key IS DISTINCT FROM record_key) AS rekeyed_events
      FROM keyed_events GROUP BY record_key) USING (record_key)
