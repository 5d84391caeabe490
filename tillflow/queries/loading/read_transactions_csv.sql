WITH invoice_lines AS (SELECT * FROM $csv_lines WHERE kind = 'record')
SELECT line_no AS record_no, file_name, t.* EXCLUDE (line_no)
FROM $typed_lines t JOIN invoice_lines USING (line_no)
