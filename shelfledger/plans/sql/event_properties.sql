-- Numbers are cut from the text, because DuckDB's parser would round them to doubles.
SELECT *,
       if(json_type(body, 'quantityDelta') = 'DOUBLE',
          regexp_extract(body, '[{,]\s*"quantityDelta"\s*:\s*([-+.\deE]+)', 1),
          body ->> 'quantityDelta') AS quantity_text,
       if(json_type(body, 'timestamp') = 'DOUBLE',
          regexp_extract(body, '[{,]\s*"timestamp"\s*:\s*([-+.\deE]+)', 1),
          body ->> 'timestamp') AS time_text
FROM json_objects[messages := event_messages]
