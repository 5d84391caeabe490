SELECT stock_code, max(category) AS category, max(description) AS description,
       max(unit_price) AS latest_unit_price
FROM raw_events
WHERE stock_code IS NOT NULL
GROUP BY ALL
