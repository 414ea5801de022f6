WITH cells AS (
    SELECT log_partition, record_key, count(*) AS size,
           row_number() OVER (PARTITION BY record_key ORDER BY size DESC, log_partition) = 1 AS is_home
    FROM inventory_events
    GROUP BY log_partition, record_key
)
SELECT log_partition, sum(size)::BIGINT AS messages, sum(if(record_key IS NULL, size, 0))::BIGINT AS null_keys,
       count(record_key) AS distinct_keys,
       first(record_key ORDER BY size DESC, record_key) FILTER (record_key IS NOT NULL) AS top_key,
       max(if(record_key IS NULL, 0, size)) AS top_key_messages,
       sum(if(record_key IS NULL OR is_home, 0, size))::BIGINT AS stray_messages,
       sum(size) / sum(sum(size)) OVER () AS load_share
FROM cells
GROUP BY log_partition
