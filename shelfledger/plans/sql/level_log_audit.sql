WITH compared AS (
    SELECT record_key, status, version - lag(version) OVER neighbours AS rise,
           [on_hand, reserved, in_transit] = lag([on_hand, reserved, in_transit]) OVER neighbours AS same_counters
    FROM decoded_levels
    WINDOW neighbours AS (PARTITION BY record_key, status = 'unreadable' ORDER BY seq)
)
SELECT record_key, count(*) AS messages, count(*) FILTER (status = 'tombstone') AS tombstones,
       count(*) FILTER (status = 'unreadable') AS unreadable, count(*) FILTER (rise = 0 AND same_counters) AS repeats,
       count(*) FILTER (rise = 0 AND NOT same_counters) AS conflicts, count(*) FILTER (rise < 0) AS regressions,
       sum(if(rise > 0, rise - 1, 0))::BIGINT AS skipped_versions
FROM compared
GROUP BY record_key
