SELECT location_id,
       if(regexp_matches(reason, '[^<white space>]'),
          translate(trim(reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          NULL) AS reason_group,
       count(*) AS adjustments, sum(greatest(-quantity_delta, 0))::BIGINT AS units_lost,
       sum(greatest(quantity_delta, 0))::BIGINT AS units_found, count(DISTINCT user_id) AS users
FROM dedup_events
WHERE event_type = 'ADJUSTMENT'
GROUP BY ALL
