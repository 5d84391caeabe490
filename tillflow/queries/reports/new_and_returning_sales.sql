WITH typed AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'guest'
                   WHEN invoice_date = min(invoice_date) OVER (PARTITION BY customer_id) THEN 'new'
                   ELSE 'returning' END AS buyer_type
    FROM $order_lines
    WHERE invoice_date IS NOT NULL
)
SELECT invoice_date AS order_date, buyer_type, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) AS invoices, sum(amount)::DECIMAL(18, 2) AS sales_amount
FROM typed
GROUP BY ALL
