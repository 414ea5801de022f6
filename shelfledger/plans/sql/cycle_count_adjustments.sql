WITH usable AS (
    SELECT DISTINCT count_id, sku || ':' || location_id AS counted_key, counted_qty,
           make_timestamp(epoch_us(counted_ts)) AS count_ts
    FROM stock_counts
    WHERE regexp_matches(sku, '[^<white space>]') AND regexp_matches(location_id, '[^<white space>]')
      AND counted_ts IS NOT NULL AND counted_qty >= 0
)
SELECT count_id, counted_key AS record_key, counted_qty, coalesce(on_hand, 0) AS book_qty,
       counted_qty - book_qty AS variance,
       row_number() OVER (PARTITION BY counted_key ORDER BY count_ts DESC, count_id DESC) = 1 AS is_latest,
       if(is_latest, variance, 0) AS adjustment
FROM usable ASOF LEFT JOIN visible_history h ON h.record_key = counted_key AND posted_ts <= count_ts
