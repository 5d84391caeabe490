WITH requests AS $requested_intervals, remaining AS (
    SELECT event_id, invoice_timestamp FROM raw_events
    ANTI JOIN requests ON invoice_timestamp >= interval_start AND invoice_timestamp < interval_end
), covered AS (
    SELECT * FROM $file_rows f
    SEMI JOIN requests ON invoice_timestamp >= interval_start AND invoice_timestamp < interval_end
), loaded AS (
    SELECT invoice_timestamp FROM covered
    WHERE event_id NOT IN (SELECT event_id FROM remaining)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY org_invoice_timestamp, line_no) = 1
)
SELECT request_id, coalesce(interval_start < interval_end, false) AS valid,
       CASE WHEN interval_start < interval_end THEN (
           SELECT count(*) FROM raw_events
           WHERE invoice_timestamp >= interval_start AND invoice_timestamp < interval_end
       ) END AS rows_before,
       CASE WHEN interval_start < interval_end THEN (
           SELECT count(*) FROM loaded
           WHERE invoice_timestamp >= interval_start AND invoice_timestamp < interval_end
       ) END AS rows_after
FROM requests
