SELECT customer_id, min(invoice_timestamp) AS first_purchase_at,
       max(invoice_timestamp) AS last_purchase_at, count(DISTINCT invoice_no) AS total_order_count,
       max(country) AS country
FROM $order_lines
WHERE customer_id IS NOT NULL
GROUP BY ALL
