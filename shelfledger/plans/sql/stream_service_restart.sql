WITH dead AS (SELECT record_key, count(*) AS letters FROM stream_dead_letters GROUP BY record_key)
SELECT record_key, coalesce(version, 0) AS version, on_hand, reserved, in_transit,
       coalesce(letters, 0) AS dead_lettered, 0::BIGINT AS repeated_versions
FROM stream_stock_service FULL JOIN dead USING (record_key)
