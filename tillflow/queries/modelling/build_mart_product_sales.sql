SELECT s.stock_code, invoice_date AS order_date, p.category,
       sum(quantity)::BIGINT AS total_event_cnt,
       sum(if(event_type = 'order', quantity, 0))::BIGINT AS order_cnt,
       sum(if(event_type = 'cancel', quantity, 0))::BIGINT AS cancel_cnt,
       sum(order_amount)::DECIMAL(18, 2) AS order_sales_amount,
       sum(cancel_amount)::DECIMAL(18, 2) AS cancel_sales_amount,
       if(total_event_cnt > 0, round(order_cnt / total_event_cnt * 100, 2), 0) AS order_rate,
       if(total_event_cnt > 0, round(cancel_cnt / total_event_cnt * 100, 2), 0) AS cancel_rate
FROM $sales s LEFT JOIN $build_dim_product p ON p.stock_code = s.stock_code
WHERE invoice_date IS NOT NULL
GROUP BY s.stock_code, invoice_date, p.category
