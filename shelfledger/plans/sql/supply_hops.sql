-- No shortest path has more links than its SKU has places.
WITH RECURSIVE edges AS (
    SELECT DISTINCT sku, origin, destination FROM transfer_links
), sources AS (
    SELECT DISTINCT sku, location_id FROM dedup_events WHERE event_type = 'RECEIPT'
), places AS (
    SELECT * FROM sources UNION SELECT sku, unnest([origin, destination]) FROM edges
), sizes AS (
    SELECT sku, count(*) AS size FROM places GROUP BY sku
), walks (sku, location_id, hops, source) AS (
    SELECT sku, location_id, 0, location_id FROM sources
    UNION
    SELECT sku, destination, hops + 1, source
    FROM walks JOIN edges USING (sku) JOIN sizes USING (sku)
    WHERE origin = location_id AND hops < size
)
SELECT sku, location_id, min(hops) AS hops, first(source ORDER BY hops, source) AS source_location_id
FROM places LEFT JOIN walks USING (sku, location_id)
GROUP BY sku, location_id
