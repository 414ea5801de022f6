-- The messages with their payload as `body` if that is one strict JSON object.
-- DuckDB's parser also takes trailing commas, NaN and Infinity, which are looked for outside strings.
SELECT *,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                        '(?i),\s*[}\]]|nan|inf')
            THEN payload END AS body
FROM messages
