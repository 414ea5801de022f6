-- The valid events with their key's counters before and after them.
WITH sums AS (
    SELECT *, sum(d_on_hand) OVER so_far AS s1, sum(d_reserved) OVER so_far AS s2, sum(d_in_transit) OVER so_far AS s3
    FROM movements
    WINDOW so_far AS (PARTITION BY record_key ORDER BY seq)
), counters AS (
    SELECT * EXCLUDE (s1, s2, s3),
           (s1 - least(0, min(s1) OVER so_far))::BIGINT AS on_hand,
           (s2 - least(0, min(s2) OVER so_far))::BIGINT AS reserved,
           (s3 - least(0, min(s3) OVER so_far))::BIGINT AS in_transit,
           count(*) OVER so_far AS version,
           max(ingest_ts) OVER so_far AS posted_ts
    FROM sums
    WINDOW so_far AS (PARTITION BY record_key ORDER BY seq)
)
SELECT *, lag(on_hand, 1, 0) OVER so_far AS on_hand_before, lag(reserved, 1, 0) OVER so_far AS reserved_before
FROM counters
WINDOW so_far AS (PARTITION BY record_key ORDER BY seq)
