WITH stored AS (SELECT * FROM raw_events WHERE ingested_at < TIMESTAMP '2025-12-01'),
     earlier AS (WITH raw_events AS (SELECT * FROM stored) SELECT * FROM $build_dim_customer)
SELECT merged.*, CASE WHEN earlier.customer_id IS NULL THEN 'inserted'
                      WHEN merged IS DISTINCT FROM earlier THEN 'updated'
                      ELSE 'unchanged' END AS action
FROM $build_dim_customer merged LEFT JOIN earlier ON earlier.customer_id = merged.customer_id
