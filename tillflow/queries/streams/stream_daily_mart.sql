WITH raw_events AS $first_topic_lines
SELECT * FROM $build_mart_daily_orders
