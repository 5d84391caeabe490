WITH invoices AS (
    SELECT customer_id, invoice_no, min(invoice_timestamp) AS ordered_at
    FROM $order_lines
    WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, lag(invoice_no) OVER history AS first_invoice_no,
       lag(ordered_at) OVER history AS first_order_at,
       invoice_no AS second_invoice_no, ordered_at AS became_repeat_at
FROM invoices
WINDOW history AS (PARTITION BY customer_id ORDER BY ordered_at, invoice_no)
QUALIFY row_number() OVER history = 2
