-- What is on hand is the newest arrivals, so the layers are filled from the back.
WITH layers AS (
    SELECT seq, record_key, posted_ts AS added_ts, on_hand - on_hand_before AS added_units,
           sum(added_units) OVER (PARTITION BY record_key ORDER BY seq DESC) - added_units AS newer_units
    FROM ledger
    WHERE on_hand > on_hand_before
)
SELECT seq, record_key, added_ts, added_units, least(added_units, on_hand - newer_units)::BIGINT AS remaining_units,
       ((SELECT now_ts FROM log_end)::DATE - added_ts::DATE)::INT AS age_days
FROM layers JOIN stock_levels USING (record_key)
WHERE on_hand > newer_units
