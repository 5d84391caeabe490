SELECT invoice_no, first_value(event_type IGNORE NULLS) OVER invoice AS event_type,
       invoice_timestamp, invoice_date, invoice_time, customer_id, country
FROM $assembled_lines
WINDOW invoice AS (PARTITION BY invoice_no ORDER BY invoice_timestamp NULLS FIRST, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER invoice = 1
