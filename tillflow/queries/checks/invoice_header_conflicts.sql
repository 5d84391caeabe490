SELECT invoice_no, count(DISTINCT [event_type]) AS type_values,
       count(DISTINCT [invoice_timestamp]) AS time_values,
       count(DISTINCT [customer_id]) AS customer_values,
       count(DISTINCT [country]) AS country_values,
       (epoch_us(max(invoice_timestamp)) - epoch_us(min(invoice_timestamp))) // 1000000
           AS span_seconds
FROM raw_events
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
HAVING greatest(type_values, time_values, customer_values, country_values) > 1
