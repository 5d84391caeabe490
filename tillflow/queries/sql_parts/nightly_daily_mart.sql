-- The daily mart as the run at 00:30 on 2 December 2025 wrote it.
WITH stored AS (SELECT * FROM raw_events WHERE ingested_at < TIMESTAMP '2025-12-02 00:30:00')
SELECT * FROM (WITH raw_events AS (SELECT * FROM stored) SELECT * FROM $build_mart_daily_orders)
