WITH invoice_lines AS (SELECT * FROM $csv_lines WHERE kind = 'record'),
     raw_events AS $first_file_rows
SELECT * FROM $build_mart_daily_orders
