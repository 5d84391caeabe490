WITH opened AS (
    SELECT invoice_no, arrival, msg_time FROM $topic_rows
    WHERE tag <> 'complete' AND invoice_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY arrival) = 1
), waits AS (
    SELECT o.msg_time::DATE AS opened_on,
           floor((epoch_us(m.msg_time) - epoch_us(o.msg_time)) / 1e6)::BIGINT AS wait
    FROM opened o LEFT JOIN $markers m ON m.invoice_no = o.invoice_no AND m.arrival > o.arrival
    QUALIFY row_number() OVER (PARTITION BY o.invoice_no ORDER BY m.arrival) = 1
), days AS (
    SELECT opened_on, count(*) AS invoices, count(wait) AS completed,
           list(wait ORDER BY wait) FILTER (wait IS NOT NULL) AS waits
    FROM waits
    GROUP BY opened_on
)
SELECT opened_on, invoices, completed, waits[(50 * completed + 99) // 100] AS median_seconds,
       waits[(95 * completed + 99) // 100] AS p95_seconds, waits[completed] AS max_seconds
FROM days
