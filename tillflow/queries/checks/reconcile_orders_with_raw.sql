WITH missing AS (
    SELECT invoice_no, event_id FROM raw_events EXCEPT SELECT invoice_no, event_id FROM order_detail
), unknown AS (
    SELECT invoice_no, event_id FROM order_detail EXCEPT SELECT invoice_no, event_id FROM raw_events
), counts AS (
    SELECT invoice_no,
           (SELECT count(*) FROM order_info t WHERE t.invoice_no = i.invoice_no) AS header_rows,
           (SELECT count(*) FROM order_detail t WHERE t.invoice_no = i.invoice_no) AS detail_rows,
           (SELECT count(*) - count(DISTINCT event_id) FROM order_detail t
            WHERE t.invoice_no = i.invoice_no) AS repeated_details,
           (SELECT count(*) FROM missing t WHERE t.invoice_no = i.invoice_no) AS missing_details,
           (SELECT count(*) FROM unknown t WHERE t.invoice_no = i.invoice_no) AS unknown_details
    FROM (SELECT invoice_no FROM order_info UNION SELECT invoice_no FROM order_detail) i
)
SELECT * FROM counts
WHERE header_rows <> 1 OR detail_rows = 0
   OR greatest(repeated_details, missing_details, unknown_details) > 0
