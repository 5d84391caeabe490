WITH lines AS (
    SELECT date_trunc('hour', invoice_timestamp) AS interval_start, line_no,
           lead(line_no) OVER sent IS NULL
               OR lead(invoice_no) OVER sent IS DISTINCT FROM invoice_no AS ends_run,
           row_number() OVER (PARTITION BY event_id ORDER BY invoice_timestamp) = 1 AS is_stored
    FROM $day_rows_from_file
    WINDOW sent AS (PARTITION BY date_trunc('hour', invoice_timestamp)
                    ORDER BY invoice_timestamp, invoice_no NULLS LAST, line_no)
)
SELECT interval_start, count(line_no) AS lines_published,
       count(*) FILTER (ends_run) AS markers_published,
       count(*) FILTER (is_stored) AS interval_count
FROM range(TIMESTAMP '2025-12-01', TIMESTAMP '2025-12-02', INTERVAL 1 HOUR) hours(interval_start)
LEFT JOIN lines USING (interval_start)
GROUP BY interval_start
