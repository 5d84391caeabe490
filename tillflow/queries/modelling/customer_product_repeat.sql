SELECT customer_id, stock_code, count(DISTINCT invoice_no) AS order_count,
       order_count >= 2 AS is_repeat, min(invoice_timestamp) AS first_purchase_at,
       max(invoice_timestamp) AS last_purchase_at
FROM $order_lines
WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL
GROUP BY customer_id, stock_code
