-- The time is cut from the text, because DuckDB's parser would round it to a double.
SELECT *, body ->> ['onHand', 'reserved', 'inTransit', 'version'] AS number_texts,
       if(json_type(body, 'lastUpdated') = 'DOUBLE',
          regexp_extract(body, '[{,]\s*"lastUpdated"\s*:\s*([-+.\deE]+)', 1), body ->> 'lastUpdated') AS time_text
FROM json_objects[messages := stock_level_log]
