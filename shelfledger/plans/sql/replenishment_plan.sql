WITH gaps AS (
    SELECT sku, location_id, (outflow + 3) // 4 - stock_levels.available_to_sell AS need
    FROM stock_levels JOIN days_of_cover USING (record_key)
    WHERE record_key = sku || ':' || location_id
), stacked AS (
    SELECT *, sum(abs(need)) OVER (PARTITION BY sku, need > 0 ORDER BY abs(need) DESC, location_id) AS high,
           high - abs(need) AS low, sum(greatest(-need, 0)) OVER (PARTITION BY sku) AS all_spare
    FROM gaps
)
SELECT n.sku, n.location_id AS destination, s.location_id AS origin,
       (least(n.high, s.high) - greatest(n.low, s.low))::BIGINT AS units
FROM stacked n JOIN stacked s ON n.sku = s.sku AND n.need > 0 AND s.need < 0 AND n.low < s.high AND s.low < n.high
UNION ALL
SELECT sku, location_id, NULL, (high - greatest(low, all_spare))::BIGINT FROM stacked WHERE need > 0 AND high > all_spare
