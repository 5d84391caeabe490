WITH placed AS (
    SELECT date_trunc('month', invoice_date)::DATE AS order_month, stock_code,
           sum(net)::DECIMAL(18, 2) AS net_amount,
           (row_number() OVER (PARTITION BY order_month
                               ORDER BY sum(net) DESC, stock_code))::INTEGER
               AS place
    FROM $sales
    WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY order_month, stock_code
)
SELECT t.order_month, t.place, t.stock_code, product_name, t.net_amount, p.place AS previous_place
FROM placed t
LEFT JOIN placed p
  ON p.stock_code = t.stock_code AND p.order_month = t.order_month - INTERVAL 1 MONTH
LEFT JOIN $build_dim_product d ON d.stock_code = t.stock_code
WHERE t.place <= 10
