WITH assembled AS (
    SELECT invoice_no, count(DISTINCT event_id) AS detail_rows,
           CASE WHEN count(invoice_timestamp) = count(*) THEN min(invoice_timestamp) END AS timed_at
    FROM $reload_interval
    WHERE invoice_no IN (SELECT invoice_no FROM $day_rows_from_file)
    GROUP BY invoice_no
), untouched AS (
    SELECT invoice_no, true AS is_header, invoice_timestamp FROM order_info
    WHERE invoice_timestamp::DATE IS DISTINCT FROM DATE '2025-12-01'
    UNION ALL
    SELECT invoice_no, false, NULL FROM order_detail
    WHERE invoice_no NOT IN (
        SELECT invoice_no FROM order_info WHERE invoice_timestamp::DATE = DATE '2025-12-01')
)
SELECT invoice_no, count(*) FILTER (is_header) AS header_rows,
       count(*) FILTER (NOT is_header) AS detail_rows, min(invoice_timestamp) AS invoice_timestamp
FROM untouched
WHERE invoice_no NOT IN (SELECT invoice_no FROM assembled)
GROUP BY invoice_no
UNION ALL
SELECT invoice_no, 1, detail_rows, timed_at FROM assembled
