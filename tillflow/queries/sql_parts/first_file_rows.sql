-- The earliest line of each event id.
SELECT * FROM $file_rows
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY org_invoice_timestamp, line_no) = 1
