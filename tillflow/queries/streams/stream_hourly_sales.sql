SELECT date_trunc('hour', invoice_timestamp) AS hour_start, country,
       count(*) FILTER (event_type = 'order') AS order_cnt,
       count(*) FILTER (event_type = 'cancel') AS cancel_cnt,
       sum(order_amount)::DECIMAL(18, 2) AS order_sales_amount,
       sum(cancel_amount)::DECIMAL(18, 2) AS cancel_sales_amount
FROM $sales
WHERE invoice_timestamp IS NOT NULL
GROUP BY ALL
