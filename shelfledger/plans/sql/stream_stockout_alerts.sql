SELECT seq, record_key, if(on_hand = 0, 'out', 'back') AS alert, on_hand, version, event_ts
FROM ledger
WHERE (on_hand = 0) != (on_hand_before = 0)
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY seq) > 1
