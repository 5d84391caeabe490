SELECT DISTINCT invoice_no, stock_code FROM raw_events
WHERE event_type = 'order' AND invoice_no IS NOT NULL AND stock_code IS NOT NULL
