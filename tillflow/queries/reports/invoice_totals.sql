WITH headers AS (
    SELECT * FROM order_info
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY invoice_timestamp NULLS LAST,
        event_type NULLS LAST, customer_id NULLS LAST, country NULLS LAST) = 1
), details AS (
    SELECT * FROM order_detail
    QUALIFY row_number() OVER (PARTITION BY invoice_no, event_id
                               ORDER BY quantity NULLS LAST, unit_price NULLS LAST) = 1
)
SELECT invoice_no, h.event_type, invoice_timestamp, customer_id, country,
       count(event_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(abs(quantity::BIGINT * unit_price)), 0)::DECIMAL(18, 2) AS amount
FROM headers h LEFT JOIN details USING (invoice_no)
GROUP BY ALL
