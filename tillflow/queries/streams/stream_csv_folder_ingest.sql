WITH invoice_lines AS $csv_lines, lines AS (
    SELECT file_name, kind, t.invoice_no,
           CASE WHEN kind = 'record' THEN t.invoice_date END AS dated_at
    FROM $typed_lines t JOIN invoice_lines USING (line_no)
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines, count(dated_at) AS dated_records,
       count(*) FILTER (kind = 'record' AND dated_at IS NULL) AS undated_records,
       count(*) FILTER (kind = 'malformed') AS malformed_lines,
       count(DISTINCT invoice_no) FILTER (dated_at IS NOT NULL) AS invoices,
       min(dated_at) AS first_at, max(dated_at) AS last_at
FROM lines
GROUP BY file_name
