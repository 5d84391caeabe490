WITH priced AS (
    SELECT * FROM $order_lines WHERE stock_code IS NOT NULL AND unit_price > 0
), medians AS (
    SELECT stock_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY stock_code
)
SELECT event_id, stock_code, unit_price, median_price,
       if(unit_price > median_price, 'high', 'low') AS direction, count(*) AS stored_rows
FROM priced JOIN medians USING (stock_code)
WHERE unit_price >= 10 * median_price OR 10 * unit_price <= median_price
GROUP BY ALL
