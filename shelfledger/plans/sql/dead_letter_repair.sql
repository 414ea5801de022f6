WITH mended AS (
    SELECT seq, event_id,
           coalesce(r.record_key, r.sku || ':' || r.location_id) AS record_key,
           translate(trim(event_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS event_type,
           if(contains(r.record_key, ':') AND regexp_matches(r.sku, '[^<white space>]') IS NOT TRUE,
              regexp_extract(r.record_key, '(?s)^(.*):(.*)$', 1), r.sku) AS sku,
           if(contains(r.record_key, ':') AND regexp_matches(r.location_id, '[^<white space>]') IS NOT TRUE,
              regexp_extract(r.record_key, '(?s)^(.*):(.*)$', 2), r.location_id) AS location_id
    FROM dlq_events r
), checked AS (
    SELECT *, (regexp_matches(event_id, '[^<white space>]') AND regexp_matches(sku, '[^<white space>]')
               AND regexp_matches(location_id, '[^<white space>]') AND event_type IN (SELECT * FROM event_types)
               AND record_key IS NOT NULL) IS TRUE AS passes
    FROM mended
), decided AS (
    SELECT *, CASE WHEN event_id IN (SELECT event_id FROM valid_events) THEN 'superseded'
                   WHEN NOT passes THEN 'unrepairable'
                   WHEN row_number() OVER (PARTITION BY event_id, passes ORDER BY seq) > 1 THEN 'duplicate'
                   ELSE 'repaired' END AS outcome
    FROM checked
)
SELECT d.seq, d.event_id, d.outcome, r.record_key, r.event_type, r.sku, r.location_id
FROM decided d LEFT JOIN decided r ON r.seq = d.seq AND r.outcome = 'repaired'
