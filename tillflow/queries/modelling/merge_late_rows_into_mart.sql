SELECT order_date, if(stored.total_event_cnt IS NULL, 'inserted', 'updated') AS action,
       stored.total_event_cnt AS old_event_cnt, rebuilt.total_event_cnt,
       stored.total_sales_amount AS old_sales_amount, rebuilt.total_sales_amount
FROM $build_mart_daily_orders rebuilt LEFT JOIN $nightly_daily_mart stored USING (order_date)
WHERE order_date IN (
    SELECT invoice_date FROM $sales WHERE ingested_at >= TIMESTAMP '2025-12-02 00:30:00')
