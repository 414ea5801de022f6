WITH RECURSIVE edges AS (
    SELECT sku, origin AS here, destination AS there FROM transfer_links
    UNION SELECT sku, destination, origin FROM transfer_links
), connected (sku, location_id, other) AS (
    SELECT sku, here, here FROM edges
    UNION SELECT c.sku, e.there, c.other FROM connected c JOIN edges e ON e.sku = c.sku AND e.here = c.location_id
), members AS (
    SELECT sku, location_id, min(other) AS pool_id, count(*) AS pool_size FROM connected GROUP BY ALL
)
SELECT m.*, (sum(coalesce(available_to_sell, 0)) OVER (PARTITION BY m.sku, pool_id))::BIGINT AS pool_available
FROM members m LEFT JOIN stock_levels ON record_key = m.sku || ':' || m.location_id
