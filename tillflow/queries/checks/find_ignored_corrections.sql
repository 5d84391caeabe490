WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS times_sent
    FROM $topic_rows WHERE tag <> 'complete'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival DESC) = 1
)
SELECT event_id, times_sent, s.quantity AS stored_quantity, l.quantity AS resent_quantity,
       s.unit_price AS stored_price, l.unit_price AS resent_price,
       (coalesce(abs(l.quantity::BIGINT * l.unit_price), 0)
        - coalesce(abs(s.quantity::BIGINT * s.unit_price), 0))::DECIMAL(18, 2) AS amount_change
FROM $first_topic_lines s JOIN latest l USING (event_id)
WHERE s.quantity IS DISTINCT FROM l.quantity OR s.unit_price IS DISTINCT FROM l.unit_price
