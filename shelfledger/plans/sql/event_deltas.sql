SELECT seq, record_key, event_type, d_on_hand, d_reserved, d_in_transit FROM movements
