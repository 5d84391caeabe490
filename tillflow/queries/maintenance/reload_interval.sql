WITH remaining AS (
    SELECT * FROM raw_events WHERE invoice_timestamp::DATE IS DISTINCT FROM DATE '2025-12-01'
), loaded AS (
    SELECT *, 'reload_001' AS load_run_id FROM $day_rows_from_file
    WHERE event_id NOT IN (SELECT event_id FROM remaining)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY org_invoice_timestamp, line_no) = 1
)
SELECT event_id, event_type, invoice_no, stock_code, category, quantity, unit_price, customer_id,
       invoice_timestamp, load_run_id
FROM (SELECT * FROM remaining UNION ALL BY NAME SELECT * FROM loaded)
