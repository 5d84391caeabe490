-- An order keeps what is still open at the end, less what later orders have added to that.
WITH entries AS (
    SELECT customer_id, stock_code, invoice_no, event_type, min(invoice_timestamp) AS entered_at,
           sum(abs(quantity::BIGINT)) AS units
    FROM $sales
    WHERE invoice_no IS NOT NULL AND customer_id IS NOT NULL AND stock_code IS NOT NULL
      AND invoice_timestamp IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
), tails AS (
    SELECT *, sum(if(event_type = 'order', units, -units)) OVER backwards AS balance,
           sum(if(event_type = 'order', units, 0)) OVER backwards - units AS ordered_later
    FROM entries
    WINDOW backwards AS (PARTITION BY customer_id, stock_code
                         ORDER BY entered_at DESC, event_type, invoice_no DESC)
), kept AS (
    SELECT *, least(units, greatest(0,
               max(balance) OVER (PARTITION BY customer_id, stock_code) - ordered_later)) AS net
    FROM tails
)
SELECT customer_id, stock_code, invoice_no, units::BIGINT AS ordered_units,
       (units - net)::BIGINT AS cancelled_units, net::BIGINT AS net_units
FROM kept
WHERE event_type = 'order'
