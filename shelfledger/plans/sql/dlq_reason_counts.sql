WITH sent AS (
    SELECT *, ingest_ts::DATE AS ingest_day, count(*) OVER (PARTITION BY ingest_day, source_system) AS received
    FROM canonical_events
)
SELECT ingest_day, source_system, reject_reason, count(*) AS rejects, received,
       count(*) / received AS reject_share, min(seq) AS first_seq
FROM sent
WHERE reject_reason IS NOT NULL
GROUP BY ingest_day, source_system, reject_reason, received
