WITH in_file AS (
    SELECT * FROM $first_file_rows WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
), in_raw AS (
    SELECT * FROM raw_events WHERE invoice_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id
        ORDER BY ingested_at, invoice_date, quantity NULLS LAST, unit_price NULLS LAST) = 1
), outcomes AS (
    SELECT invoice_date, CASE
        WHEN r.tag IS NULL THEN 'file' WHEN f.tag IS NULL THEN 'raw'
        WHEN f.quantity IS DISTINCT FROM r.quantity OR f.unit_price IS DISTINCT FROM r.unit_price
        THEN 'changed' ELSE 'same' END AS outcome
    FROM in_file f FULL JOIN in_raw r USING (event_id, invoice_date)
)
SELECT invoice_date AS order_date, count(*) FILTER (outcome = 'file') AS only_in_file,
       count(*) FILTER (outcome = 'raw') AS only_in_raw,
       count(*) FILTER (outcome = 'changed') AS changed, count(*) FILTER (outcome = 'same') AS same,
       bool_or(outcome <> 'raw') AND bool_or(outcome <> 'same') AS needs_reload
FROM outcomes
GROUP BY invoice_date
