WITH identified AS (
    SELECT * FROM raw_events
    WHERE invoice_no IS NOT NULL AND customer_id IS NOT NULL AND stock_code IS NOT NULL
      AND invoice_timestamp IS NOT NULL
), cancelled AS (
    SELECT invoice_no AS cancel_invoice_no, customer_id, stock_code,
           min(invoice_timestamp) AS cancelled_at
    FROM identified WHERE event_type = 'cancel' GROUP BY ALL
)
SELECT c.*, o.invoice_no AS order_invoice_no, o.invoice_timestamp AS ordered_at,
       (epoch_us(cancelled_at) - epoch_us(o.invoice_timestamp)) // 1000000 AS seconds_to_cancel
FROM cancelled c LEFT JOIN identified o
  ON o.event_type = 'order' AND o.customer_id = c.customer_id AND o.stock_code = c.stock_code
 AND o.invoice_timestamp <= cancelled_at
QUALIFY row_number() OVER (PARTITION BY cancel_invoice_no, c.customer_id, c.stock_code
                           ORDER BY o.invoice_timestamp DESC, o.invoice_no DESC) = 1
