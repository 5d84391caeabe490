SELECT * FROM $nightly_daily_mart WHERE order_date <> DATE '2025-12-01'
UNION ALL
SELECT * FROM $build_mart_daily_orders WHERE order_date = DATE '2025-12-01'
