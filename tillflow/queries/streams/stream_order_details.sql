SELECT event_id, event_type, invoice_no, stock_code, category, description, quantity, unit_price
FROM $assembled_lines
