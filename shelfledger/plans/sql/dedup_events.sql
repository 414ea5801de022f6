SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM valid_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
