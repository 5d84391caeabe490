WITH windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, invoice_timestamp) - to_minutes(back) AS window_start,
           count(*) AS line_count, sum(amount)::DECIMAL(18, 2) AS sales_amount
    FROM $order_lines, (VALUES (0), (15), (30), (45)) quarters(back)
    WHERE invoice_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT window_start::DATE AS order_date, * FROM windows
QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY line_count DESC, window_start) = 1
