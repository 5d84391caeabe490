WITH judged AS (
    SELECT 'raw_events' AS table_name, invoice_no,
           invoice_timestamp::DATE = DATE '2025-12-01' AS goes FROM raw_events
    UNION ALL
    SELECT 'order_info', invoice_no, invoice_timestamp::DATE = DATE '2025-12-01' FROM order_info
    UNION ALL
    SELECT 'order_detail', invoice_no, invoice_no IN (
        SELECT invoice_no FROM order_info WHERE invoice_timestamp::DATE = DATE '2025-12-01')
    FROM order_detail
)
SELECT table_name, invoice_no, count(*) FILTER (goes) AS rows_deleted,
       count(*) FILTER (goes IS NOT TRUE) AS rows_left
FROM judged
GROUP BY ALL
