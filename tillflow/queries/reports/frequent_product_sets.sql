WITH RECURSIVE items AS $basket_items, total AS (
    SELECT count(DISTINCT invoice_no) AS n FROM items
), sets(codes, invoices) AS (
    SELECT [stock_code], list(invoice_no) FROM items
    GROUP BY stock_code
    HAVING count(*) >= 5 AND count(*) * 200 >= (SELECT n FROM total)
    UNION ALL
    SELECT list_append(codes, stock_code), list(invoice_no)
    FROM (SELECT codes, unnest(invoices) AS invoice_no FROM sets) JOIN items USING (invoice_no)
    WHERE stock_code > codes[-1]
    GROUP BY codes, stock_code
    HAVING count(*) >= 5 AND count(*) * 200 >= (SELECT n FROM total)
)
SELECT codes, len(codes)::INTEGER AS set_size, len(invoices) AS baskets,
       len(invoices) / n AS support
FROM sets, total
WHERE len(codes) >= 2
