SELECT invoice_date AS order_date, count(*) AS total_event_cnt,
       count(*) FILTER (event_type = 'order') AS order_cnt,
       count(*) FILTER (event_type = 'cancel') AS cancel_cnt,
       sum(net)::DECIMAL(18, 2) AS total_sales_amount,
       sum(order_amount)::DECIMAL(18, 2) AS order_sales_amount,
       sum(cancel_amount)::DECIMAL(18, 2) AS cancel_sales_amount,
       round(order_cnt / total_event_cnt * 100, 2) AS order_rate,
       round(cancel_cnt / total_event_cnt * 100, 2) AS cancel_rate
FROM $sales
WHERE invoice_date IS NOT NULL
GROUP BY invoice_date
