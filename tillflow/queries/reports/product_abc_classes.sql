WITH products AS (
    SELECT stock_code, sum(amount)::DECIMAL(18, 2) AS sales_amount FROM $order_lines
    WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY stock_code
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(sales_amount) OVER best AS reached,
           sum(sales_amount) OVER () AS total
    FROM products
    WINDOW best AS (ORDER BY sales_amount DESC, stock_code)
)
SELECT stock_code, sales_amount, place,
       (reached * 100)::DOUBLE / nullif(total * 100, 0)::DOUBLE AS cumulative_share,
       CASE WHEN (reached - sales_amount) * 100 < total * 80 THEN 'A'
            WHEN (reached - sales_amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
