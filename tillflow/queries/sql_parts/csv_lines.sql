-- Each archived text line with its kind and, for a record, its eight fields.
WITH contents AS (
    SELECT record_no, file_name, regexp_replace(csv_text, '^\x{FEFF}|\r\z', '', 'g') AS content
    FROM csv_records
), kinds AS (
    SELECT *, CASE
        WHEN content = 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,'
                       || 'CustomerID,Country' THEN 'header'
        WHEN content = '' THEN 'blank'
        WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^,"]*),){8}') THEN 'record'
        ELSE 'malformed' END AS kind
    FROM contents
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS f
    FROM kinds
)
SELECT record_no AS line_no, file_name, kind, f[1] AS invoice_no, f[2] AS stock_code,
       f[3] AS description, f[4] AS quantity, f[5] AS invoice_date, f[6] AS unit_price,
       f[7] AS customer_id, f[8] AS country
FROM split
