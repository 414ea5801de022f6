SELECT event_type, count(seq) AS events
FROM event_types LEFT JOIN accepted_messages USING (event_type)
GROUP BY event_type
