SELECT event_id, event_type, invoice_no, stock_code, category, description, quantity, unit_price,
       invoice_timestamp
FROM raw_events
WHERE invoice_no IN (SELECT invoice_no FROM $markers)
