WITH invoices AS (
    SELECT invoice_no FROM order_info UNION SELECT invoice_no FROM order_detail
), lines AS (
    SELECT * FROM $dedup_raw_events
), repaired AS (
    SELECT invoice_no,
           first(event_type ORDER BY invoice_timestamp NULLS FIRST, event_id)
               FILTER (event_type IS NOT NULL) AS event_type,
           first({'time': invoice_timestamp, 'customer': customer_id, 'country': country}
                 ORDER BY invoice_timestamp NULLS FIRST, event_id) AS head,
           count(*) AS detail_rows, sum(abs(quantity * unit_price::DECIMAL(24, 2))) AS amount
    FROM lines GROUP BY invoice_no
), added AS (
    SELECT invoice_no, count(*) AS n FROM lines
    ANTI JOIN order_detail USING (invoice_no, event_id) GROUP BY invoice_no
), set_aside AS (
    SELECT invoice_no, count(*) AS n FROM order_detail
    ANTI JOIN lines USING (invoice_no, event_id) GROUP BY invoice_no
)
SELECT invoice_no, event_type, head.time AS invoice_timestamp, head.customer AS customer_id,
       head.country AS country, (detail_rows IS NOT NULL)::BIGINT AS header_rows,
       coalesce(detail_rows, 0) AS detail_rows, coalesce(amount, 0)::DECIMAL(18, 2) AS amount,
       coalesce(added.n, 0) AS details_added, coalesce(set_aside.n, 0) AS details_set_aside
FROM invoices
LEFT JOIN repaired USING (invoice_no)
LEFT JOIN added USING (invoice_no)
LEFT JOIN set_aside USING (invoice_no)
