WITH timed AS (
    SELECT *, min(ingest_ts) FILTER (event_type = 'RESERVATION') OVER (PARTITION BY correlation_id, record_key)
              + INTERVAL 24 HOURS AS deadline
    FROM reservation_moves
)
SELECT correlation_id, record_key, deadline, sum(if(event_type = 'RESERVATION', units, -units))::BIGINT AS release_units
FROM timed
WHERE ingest_ts <= deadline AND deadline < (SELECT now_ts FROM log_end)
GROUP BY correlation_id, record_key, deadline
HAVING release_units > 0
