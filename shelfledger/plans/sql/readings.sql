-- Every text that should hold a number or a time, with the whole number and the instants that it stands for.
WITH parts AS (
    SELECT DISTINCT text,
           regexp_extract(text, '^(-?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?$', ['sign', 'whole', 'part', 'power']) AS n,
           regexp_extract(text, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d)(?:(:[0-5]\d(?:\.\d{1,6})?)(\d*))?'
                                || '(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)$',
                          ['minute', 'second', 'rest', 'sign', 'hours', 'minutes']) AS t
    FROM texts
), shifted AS (
    SELECT *, n.whole || n.part || repeat('0', 30) AS digits,
           (length(n.whole) + greatest(-9999, least(9999, coalesce(try_cast(n.power AS DOUBLE), 0))))::INT AS point,
           if(t.sign = '-', -1, 1) * (('0' || t.hours)::INT * 60 + ('0' || t.minutes)::INT) AS offset_minutes
    FROM parts
), converted AS (
    SELECT text,
           if(n.whole != '', try_cast(n.sign || '0' || left(digits, greatest(point, 0)) AS BIGINT), NULL) AS number,
           if(n.whole != '', try_cast(n.sign || '0' || left(digits, greatest(point + 6, 0)) AS BIGINT), NULL) AS micros,
           if(t.minute >= '0001' AND abs(offset_minutes) <= 18 * 60 AND (t.rest = '' OR contains(t.second, '.')),
              try_cast(t.minute || if(t.second = '', ':00', t.second) AS TIMESTAMP) - to_minutes(offset_minutes),
              NULL) AS iso_ts
    FROM shifted
)
SELECT text, number, iso_ts,
       CASE WHEN coalesce(micros, epoch_us(iso_ts)) BETWEEN epoch_us(TIMESTAMP '0001-01-01')
                                                        AND epoch_us(TIMESTAMP '9999-12-31 23:59:59.999999')
            THEN make_timestamp(coalesce(micros, epoch_us(iso_ts))) END AS any_ts
FROM converted
