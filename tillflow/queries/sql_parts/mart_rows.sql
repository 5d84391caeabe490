-- The rows of all three marts side by side.
SELECT 'mart_daily_orders' AS table_name, * FROM $build_mart_daily_orders
UNION ALL BY NAME
SELECT 'mart_product_sales' AS table_name, * FROM $build_mart_product_sales
UNION ALL BY NAME
SELECT 'mart_customer_repeat' AS table_name, * FROM $build_mart_customer_repeat
