WITH days AS (
    SELECT invoice_timestamp::DATE AS order_date, count(*) AS n,
           count(*) FILTER (ingested_at >= invoice_timestamp::DATE + INTERVAL '1 day 30 minutes')
               AS missed_refresh,
           list_sort(list(floor(epoch_us(ingested_at - invoice_timestamp) / 1e6)::BIGINT))
               AS lags
    FROM raw_events
    WHERE invoice_timestamp IS NOT NULL
    GROUP BY order_date
)
SELECT order_date, n AS row_count, missed_refresh, lags[(50 * n + 99) // 100] AS median_lag,
       lags[(95 * n + 99) // 100] AS p95_lag, lags[n] AS max_lag
FROM days
