-- One event per dated invoice line.
SELECT line_no, invoice_no || '-' || l.stock_code AS event_id,
       CASE WHEN invoice_no LIKE 'C%' THEN 'cancel' ELSE 'order' END AS event_type, invoice_no,
       CASE WHEN regexp_full_match(l.stock_code, '[0-9]+') THEN l.stock_code
            ELSE left(l.stock_code, -1) END AS stock_code,
       CASE WHEN regexp_full_match(l.stock_code, '[0-9]+') THEN 'ETC'
            ELSE right(l.stock_code, 1) END AS category,
       description, quantity, unit_price, customer_id, country,
       invoice_date + INTERVAL 15 YEAR AS invoice_timestamp,
       invoice_date AS org_invoice_timestamp, 'in_process' AS tag
FROM $typed_lines l
WHERE invoice_date IS NOT NULL
