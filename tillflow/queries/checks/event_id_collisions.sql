WITH lines AS (
    SELECT event_id, line_no, e.quantity, e.unit_price, row_number() OVER event > 1 AS dropped,
           first(line_no) OVER event AS kept_line_no,
           [l.invoice_no, l.stock_code, l.description, l.quantity, l.invoice_date, l.unit_price,
            l.customer_id, l.country] AS fields,
           fields IS NOT DISTINCT FROM first(fields) OVER event AS same
    FROM $line_events e JOIN invoice_lines l USING (line_no)
    WHERE event_id IS NOT NULL
    WINDOW event AS (PARTITION BY event_id ORDER BY org_invoice_timestamp, line_no)
)
SELECT event_id, kept_line_no, count(*) AS dropped_lines, count(*) FILTER (same) AS exact_repeats,
       coalesce(sum(quantity) FILTER (NOT same), 0)::BIGINT AS lost_quantity,
       coalesce(sum(abs(quantity::BIGINT * unit_price)) FILTER (NOT same), 0)::DECIMAL(18, 2)
           AS lost_amount
FROM lines
WHERE dropped
GROUP BY event_id, kept_line_no
