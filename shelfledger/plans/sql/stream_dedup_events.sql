SELECT * FROM accepted_messages QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
