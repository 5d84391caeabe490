WITH counted AS (
    SELECT invoice_no, arrival, msg_time, false AS is_marker FROM $first_topic_lines
    WHERE invoice_no IS NOT NULL
    UNION ALL SELECT *, true FROM $markers
), invoices AS (
    SELECT invoice_no, count(*) FILTER (NOT is_marker) AS line_count,
           count(*) FILTER (is_marker) AS marker_count,
           count(*) FILTER (arrival > last_marker) AS waiting_lines, max(msg_time) AS last_seen
    FROM (SELECT *, max(if(is_marker, arrival, 0)) OVER (PARTITION BY invoice_no) AS last_marker
          FROM counted)
    GROUP BY invoice_no
)
SELECT invoice_no,
       CASE WHEN marker_count = 0 THEN 'no_marker' WHEN line_count = 0 THEN 'no_lines'
            ELSE 'late_lines' END AS status,
       line_count, marker_count, waiting_lines, last_seen
FROM invoices
WHERE waiting_lines > 0 OR line_count = 0
