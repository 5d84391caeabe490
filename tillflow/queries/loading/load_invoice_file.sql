-- All columns but ingested_at, which is the time of loading.
SELECT event_id, event_type, invoice_no, stock_code, category, description, quantity, unit_price,
       customer_id, country, invoice_timestamp, invoice_date, invoice_time, org_invoice_timestamp,
       'run_001' AS load_run_id, tag
FROM $first_file_rows
