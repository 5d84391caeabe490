-- Dated order lines of known customers and invoices.
SELECT * FROM $order_lines
WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL
