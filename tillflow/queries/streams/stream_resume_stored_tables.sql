WITH added AS (
    SELECT invoice_no, event_id, arrival FROM $first_topic_lines
    WHERE event_id NOT IN (SELECT event_id FROM raw_events)
), final_raw AS (
    SELECT invoice_no, event_id, 0 AS arrival FROM raw_events UNION ALL SELECT * FROM added
), taken AS (
    SELECT DISTINCT r.invoice_no, r.event_id
    FROM final_raw r JOIN $markers m ON m.invoice_no = r.invoice_no AND m.arrival > r.arrival
), new_details AS (
    SELECT * FROM taken EXCEPT SELECT invoice_no, event_id FROM order_detail
), final_headers AS (
    SELECT invoice_no FROM order_info
    UNION ALL (SELECT invoice_no FROM taken EXCEPT SELECT invoice_no FROM order_info)
), named AS (
    SELECT DISTINCT invoice_no FROM $topic_rows WHERE tag IS NOT NULL AND invoice_no IS NOT NULL
), counts AS (
    SELECT invoice_no,
           (SELECT count(*) FROM final_raw t WHERE t.invoice_no = n.invoice_no) AS raw_rows,
           (SELECT count(*) FROM final_headers t WHERE t.invoice_no = n.invoice_no) AS header_rows,
           (SELECT count(*) FROM order_detail t WHERE t.invoice_no = n.invoice_no) AS old_details,
           (SELECT count(*) FROM added t WHERE t.invoice_no = n.invoice_no) AS raw_added,
           (SELECT count(*) FROM new_details t WHERE t.invoice_no = n.invoice_no) AS details_added
    FROM named n
)
SELECT invoice_no, raw_rows, header_rows, old_details + details_added AS detail_rows, raw_added,
       details_added
FROM counts
