SELECT invoice_date AS order_date, count(DISTINCT customer_id) AS total_customer_cnt,
       count(DISTINCT customer_id) FILTER (total_order_count >= 2) AS repeat_customer_cnt,
       round(repeat_customer_cnt / total_customer_cnt * 100, 2) AS repeat_customer_rate
FROM $order_lines o JOIN $build_dim_customer c USING (customer_id)
WHERE invoice_date IS NOT NULL
GROUP BY invoice_date
