SELECT ['month_country', 'month', 'country', 'total'][grouping(order_month, country) + 1]
           AS group_level,
       order_month, country,
       count(DISTINCT invoice_no) FILTER (event_type = 'order') AS order_invoices,
       count(DISTINCT customer_id) FILTER (event_type = 'order') AS buyers,
       sum(order_amount)::DECIMAL(18, 2) AS order_sales_amount,
       sum(cancel_amount)::DECIMAL(18, 2) AS cancel_sales_amount,
       sum(net)::DECIMAL(18, 2) AS total_sales_amount
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS order_month FROM $sales)
WHERE invoice_date IS NOT NULL
GROUP BY CUBE (order_month, country)
HAVING count(*) > 0
