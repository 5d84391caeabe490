WITH days AS $build_mart_daily_orders, calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM days
), filled AS (
    SELECT order_date, coalesce(total_sales_amount, 0)::DECIMAL(18, 2) AS net_amount
    FROM calendar LEFT JOIN days USING (order_date)
)
SELECT *, (sum(net_amount * 100) OVER week)::DOUBLE / count(*) OVER week / 100 AS avg_7d,
       (net_amount - lag(net_amount, 7) OVER (ORDER BY order_date))::DECIMAL(18, 2) AS week_change,
       (sum(net_amount) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date))
           ::DECIMAL(18, 2) AS month_to_date
FROM filled
WINDOW week AS (ORDER BY order_date ROWS 6 PRECEDING)
