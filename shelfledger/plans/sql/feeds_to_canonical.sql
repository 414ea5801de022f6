SELECT *
FROM source_union
WHERE event_id IS NOT NULL AND event_type IS NOT NULL
  AND regexp_matches(sku, '[^<white space>]') AND regexp_matches(location_id, '[^<white space>]')
