-- The first line to arrive for each event id.
SELECT * FROM $topic_rows WHERE tag <> 'complete'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
