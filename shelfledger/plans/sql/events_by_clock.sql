-- The valid events, numbered anew in the order of their own times.
SELECT * REPLACE (row_number() OVER (PARTITION BY record_key ORDER BY event_ts, seq) AS seq),
       row_number() OVER (PARTITION BY record_key ORDER BY seq) AS arrival_rank
FROM valid_events
