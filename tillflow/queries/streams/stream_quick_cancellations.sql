SELECT c.invoice_no AS cancel_invoice_no, customer_id, stock_code,
       c.invoice_timestamp AS cancelled_at, o.invoice_timestamp AS ordered_at,
       o.invoice_no AS order_invoice_no
FROM raw_events c JOIN raw_events o USING (customer_id, stock_code)
WHERE c.event_type = 'cancel' AND o.event_type = 'order'
  AND c.invoice_no IS NOT NULL AND o.invoice_no IS NOT NULL
  AND o.invoice_timestamp BETWEEN c.invoice_timestamp - INTERVAL 24 HOUR AND c.invoice_timestamp
QUALIFY row_number() OVER (PARTITION BY cancel_invoice_no, customer_id, stock_code, cancelled_at
                           ORDER BY ordered_at DESC, order_invoice_no DESC) = 1
