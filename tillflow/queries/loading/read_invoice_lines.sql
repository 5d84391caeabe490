WITH invoices AS (
    SELECT invoice_no, count(*) AS size, max(ingested_at) AS latest,
           epoch_us(max(ingested_at)) - epoch_us(min(ingested_at)) AS span
    FROM raw_events WHERE invoice_no IS NOT NULL GROUP BY invoice_no
)
SELECT * FROM raw_events
WHERE invoice_no IN (
    SELECT unnest([first(invoice_no ORDER BY size DESC, invoice_no),
                   first(invoice_no ORDER BY span DESC, invoice_no),
                   first(invoice_no ORDER BY latest DESC, invoice_no),
                   'x'' OR ''1''=''1'])
    FROM invoices)
