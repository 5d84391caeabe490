SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM raw_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at,
    event_type NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST, category NULLS FIRST,
    description NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST,
    country NULLS FIRST, invoice_timestamp NULLS FIRST, invoice_date NULLS FIRST,
    invoice_time NULLS FIRST, org_invoice_timestamp NULLS FIRST, load_run_id, tag) = 1
