-- The canonical events of the feeds, numbered in their order of arrival.
SELECT row_number() OVER (ORDER BY ingest_ts, event_id) AS seq, * FROM feeds_to_canonical
