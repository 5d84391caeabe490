WITH products AS (
    SELECT stock_code, category,
           coalesce(sum(abs(quantity::BIGINT)) FILTER (event_type = 'order'), 0)::BIGINT
               AS ordered_units,
           coalesce(sum(abs(quantity::BIGINT)) FILTER (event_type = 'cancel'), 0)::BIGINT
               AS cancelled_units
    FROM $sales
    WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, cancelled_units / nullif(ordered_units, 0) AS cancel_ratio,
       sum(cancelled_units) OVER kind / nullif(sum(ordered_units) OVER kind, 0) AS category_ratio
FROM products
WINDOW kind AS (PARTITION BY category)
