WITH requests AS (
    SELECT lookup_id, sku || ':' || location_id AS wanted_key, make_timestamp(epoch_us(requested_ts)) AS asked_ts
    FROM stock_lookups
)
SELECT lookup_id, version IS NOT NULL AS found, on_hand, reserved, in_transit, version,
       epoch_us(asked_ts) - epoch_us(posted_ts) AS age_micros
FROM requests ASOF LEFT JOIN visible_history ON record_key = wanted_key AND posted_ts <= asked_ts
