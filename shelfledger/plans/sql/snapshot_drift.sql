SELECT record_key,
       CASE WHEN s.version IS NULL THEN 'only_published'
            WHEN p.version IS NULL
                 AND record_key IN (SELECT record_key FROM stock_level_log WHERE payload IS NULL) THEN 'deleted'
            WHEN p.version IS NULL THEN 'only_stored'
            WHEN s.version < p.version THEN 'behind'
            WHEN s.version > p.version THEN 'ahead'
            WHEN s.on_hand != p.on_hand OR s.reserved != p.reserved OR s.in_transit != p.in_transit THEN 'diverged'
            ELSE 'same' END AS verdict,
       s.version AS stored_version, p.version AS published_version,
       coalesce(p.on_hand, 0) - coalesce(s.on_hand, 0) AS on_hand_gap
FROM stock_snapshot s FULL JOIN stream_level_consumer p USING (record_key)
