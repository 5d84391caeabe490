-- Invoice lines with their text fields converted; null where unreadable.
SELECT line_no, invoice_no, stock_code, description,
       CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.0)?')
            THEN try_cast(split_part(quantity, '.', 1) AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?')
              OR regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(invoice_date,
                              ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S'])
       END AS invoice_date,
       CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(unit_price AS DECIMAL(10, 2)) END AS unit_price,
       CASE WHEN regexp_full_match(customer_id, '[0-9]+(\.0)?')
            THEN coalesce(nullif(ltrim(split_part(customer_id, '.', 1), '0'), ''), '0')
       END AS customer_id,
       country
FROM invoice_lines
