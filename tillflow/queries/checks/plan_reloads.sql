WITH days AS (SELECT * FROM $reconcile_file_with_raw WHERE needs_reload), runs AS (
    SELECT d.*, (SELECT max(s.order_date) FROM days s
                 WHERE s.order_date <= d.order_date
                   AND s.order_date - 1 NOT IN (SELECT order_date FROM days)) AS first_day
    FROM days d
)
SELECT row_number() OVER (ORDER BY first_day) AS request_id,
       strftime(first_day, '%Y-%m-%d 00:00:00') AS target_start,
       strftime(max(order_date) + 1, '%Y-%m-%d 00:00:00') AS target_end,
       sum(only_in_file)::BIGINT AS events_to_add, sum(only_in_raw)::BIGINT AS events_to_remove,
       sum(changed)::BIGINT AS events_to_change
FROM runs
GROUP BY first_day
