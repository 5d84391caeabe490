WITH usual AS (
    SELECT stock_code, invoice_date, unit_price FROM $order_lines
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND unit_price > 0
    GROUP BY stock_code, invoice_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, invoice_date
                               ORDER BY count(*) DESC, unit_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY invoice_date)
            - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY invoice_date) AS run
    FROM usual
)
SELECT stock_code, min(invoice_date) AS valid_from,
       lead(min(invoice_date)) OVER (PARTITION BY stock_code ORDER BY min(invoice_date))
           AS valid_to,
       unit_price, count(*) AS selling_days
FROM runs
GROUP BY stock_code, unit_price, run
