SELECT line_no, concat_ws(',',
           CASE WHEN t.invoice_date IS NULL THEN 'bad_date' END,
           CASE WHEN t.invoice_no IS NULL THEN 'no_invoice' END,
           CASE WHEN t.stock_code IS NULL THEN 'no_code' END,
           CASE WHEN t.quantity IS NULL THEN 'bad_quantity' END,
           CASE WHEN t.unit_price IS NULL THEN 'bad_price' END,
           CASE WHEN t.customer_id IS NULL AND l.customer_id IS NOT NULL THEN 'bad_customer' END
       ) AS reasons,
       t.invoice_date IS NULL AS dropped,
       l.invoice_no, l.stock_code, l.quantity, l.invoice_date, l.unit_price, l.customer_id
FROM invoice_lines l JOIN $typed_lines t USING (line_no)
WHERE reasons <> ''
