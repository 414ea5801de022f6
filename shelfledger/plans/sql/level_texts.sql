SELECT unnest(list_append(number_texts, time_text)) AS text FROM level_properties
