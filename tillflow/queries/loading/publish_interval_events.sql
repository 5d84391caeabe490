WITH events AS (SELECT * FROM $line_events WHERE invoice_timestamp::DATE = DATE '2025-12-01')
SELECT message_no, tag, invoice_no, event_id,
       strftime(invoice_timestamp, '%Y-%m-%d') AS target_date,
       strftime(invoice_timestamp, '%H:%M:%S') AS target_time
FROM $event_log
