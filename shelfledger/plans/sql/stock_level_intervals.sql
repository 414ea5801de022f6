WITH openings AS (
    SELECT * FROM visible_history
    QUALIFY [on_hand, reserved, in_transit]
            IS DISTINCT FROM lag([on_hand, reserved, in_transit]) OVER (PARTITION BY record_key ORDER BY seq)
)
SELECT record_key, posted_ts AS valid_from, lead(posted_ts) OVER (PARTITION BY record_key ORDER BY seq) AS valid_to,
       on_hand, reserved, in_transit, version
FROM openings
