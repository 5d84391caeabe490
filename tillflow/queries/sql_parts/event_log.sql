-- The relation "events" with a marker behind each run of one invoice, numbered.
WITH placed AS (
    SELECT *, row_number() OVER sent AS place,
           lead(line_no) OVER sent IS NULL
               OR lead(invoice_no) OVER sent IS DISTINCT FROM invoice_no AS ends_run
    FROM events
    WINDOW sent AS (ORDER BY org_invoice_timestamp, invoice_no NULLS LAST, line_no)
), mixed AS (
    SELECT * FROM placed
    UNION ALL BY NAME
    SELECT place, invoice_no, 'complete' AS tag FROM placed WHERE ends_run
)
SELECT row_number() OVER (ORDER BY place, tag = 'complete') AS message_no, * FROM mixed
