SELECT seq, record_key, event_type, on_hand_before, reserved_before,
       on_hand - on_hand_before - d_on_hand AS on_hand_shortfall,
       reserved - reserved_before - d_reserved AS reserved_shortfall
FROM ledger
WHERE on_hand_shortfall > 0 OR reserved_shortfall > 0
