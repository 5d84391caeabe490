SELECT stock_code, unit_price AS latest_price, invoice_timestamp AS priced_at,
       max(unit_price) OVER (PARTITION BY stock_code) AS highest_price
FROM $order_lines
WHERE stock_code IS NOT NULL AND unit_price IS NOT NULL AND invoice_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_code
                           ORDER BY invoice_timestamp DESC, event_id DESC, unit_price DESC) = 1
