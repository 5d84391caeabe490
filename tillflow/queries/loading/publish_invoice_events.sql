WITH events AS $line_events
SELECT message_no, tag, invoice_no, event_id, event_type, stock_code, category, description,
       quantity, unit_price, customer_id, country,
       strftime(org_invoice_timestamp, '%Y-%m-%dT%H:%M:%S') AS original_invoice_timestamp,
       strftime(invoice_timestamp, '%Y-%m-%dT%H:%M:%S') AS invoice_timestamp
FROM $event_log
