-- Every value of both dimensions and the three marts as text, with its key and its column's place.
WITH tables AS (
    SELECT 'dim_customer' AS table_name, customer_id, NULL AS stock_code, NULL::DATE AS order_date,
           to_json(t) AS content
    FROM $build_dim_customer t
    UNION ALL SELECT 'dim_product', NULL, stock_code, NULL, to_json(t) FROM $build_dim_product t
    UNION ALL
    SELECT 'mart_daily_orders', NULL, NULL, order_date, to_json(t) FROM $build_mart_daily_orders t
    UNION ALL
    SELECT 'mart_product_sales', NULL, stock_code, order_date, to_json(t)
    FROM $build_mart_product_sales t
    UNION ALL
    SELECT 'mart_customer_repeat', NULL, NULL, order_date, to_json(t)
    FROM $build_mart_customer_repeat t
), cells AS (
    SELECT *, unnest(json_keys(content)) AS name,
           generate_subscripts(json_keys(content), 1) AS place
    FROM tables
)
SELECT * EXCLUDE (content), (content -> name)::VARCHAR AS value FROM cells
