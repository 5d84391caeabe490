-- The file's raw rows of 1 December 2025.
SELECT * FROM $file_rows WHERE invoice_date = DATE '2025-12-01'
