-- The relation "events" with the id, day and time of day that the raw table gives each row.
SELECT * REPLACE (
           coalesce(event_id, sha256(concat_ws('||',
               coalesce(invoice_no, ''), coalesce(stock_code, ''), coalesce(category, ''),
               coalesce(customer_id, ''),
               coalesce(strftime(invoice_timestamp, '%Y-%m-%d %H:%M:%S'), ''),
               coalesce(event_type, '')))) AS event_id,
           trim(description, ' ') AS description),
       CAST(invoice_timestamp AS DATE) AS invoice_date,
       strftime(invoice_timestamp, '%H:%M:%S') AS invoice_time
FROM events
