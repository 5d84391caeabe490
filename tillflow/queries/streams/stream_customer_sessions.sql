WITH steps AS (
    SELECT *, invoice_timestamp - lag(invoice_timestamp) OVER (
                  PARTITION BY customer_id ORDER BY invoice_timestamp) > INTERVAL 30 MINUTE AS opens
    FROM $sales
    WHERE customer_id IS NOT NULL AND invoice_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
                  PARTITION BY customer_id ORDER BY invoice_timestamp) AS session_no
    FROM steps
)
SELECT customer_id, min(invoice_timestamp) AS session_start, max(invoice_timestamp) AS session_end,
       count(*) AS line_count, count(*) FILTER (event_type = 'cancel') AS cancel_cnt,
       sum(net)::DECIMAL(18, 2) AS net_amount
FROM numbered
GROUP BY customer_id, session_no
