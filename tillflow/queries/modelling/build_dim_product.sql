WITH products AS (
    SELECT stock_code,
           first(category ORDER BY invoice_timestamp NULLS FIRST, event_id, category)
               FILTER (category IS NOT NULL) AS category,
           first(description ORDER BY invoice_timestamp NULLS FIRST, event_id, description)
               FILTER (description IS NOT NULL) AS description,
           max(unit_price) AS latest_unit_price
    FROM raw_events
    WHERE event_type = 'order' AND stock_code IS NOT NULL
    GROUP BY stock_code
)
SELECT stock_code, category, description, description AS product_name, latest_unit_price
FROM products
