SELECT unnest([quantity_text, time_text]) AS text FROM event_properties
