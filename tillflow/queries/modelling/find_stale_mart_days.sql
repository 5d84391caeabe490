WITH early AS (SELECT * FROM raw_events WHERE ingested_at < TIMESTAMP '2025-12-02 00:30:00'),
     stored AS (WITH raw_events AS (SELECT * FROM early) SELECT * FROM $mart_rows),
     rebuilt AS $mart_rows
SELECT table_name, order_date, count(*) FILTER (is_stored) AS outdated_rows,
       count(*) FILTER (NOT is_stored) AS missing_rows
FROM (
    SELECT *, true AS is_stored FROM (SELECT * FROM stored EXCEPT SELECT * FROM rebuilt)
    UNION ALL
    SELECT *, false FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM stored)
)
GROUP BY table_name, order_date
