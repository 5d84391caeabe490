SELECT customer_id, min(invoice_timestamp) AS first_purchase_at,
       max(invoice_timestamp) AS last_purchase_at, count(DISTINCT invoice_no) AS total_order_count,
       first(country ORDER BY invoice_timestamp NULLS FIRST, event_id, country)
           FILTER (country IS NOT NULL) AS country
FROM raw_events
WHERE event_type = 'order' AND customer_id IS NOT NULL
GROUP BY customer_id
