WITH hours AS (
    SELECT DISTINCT date_trunc('hour', invoice_timestamp) AS hour FROM raw_events
    WHERE invoice_timestamp IS NOT NULL
), gaps AS (
    SELECT hour + INTERVAL 1 HOUR AS gap_start, lead(hour) OVER (ORDER BY hour) AS gap_end
    FROM hours
)
SELECT gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS gap_hours,
       count(invoice_timestamp) AS rows_week_before
FROM gaps LEFT JOIN raw_events
  ON invoice_timestamp >= gap_start - INTERVAL 7 DAY
 AND invoice_timestamp < gap_end - INTERVAL 7 DAY
WHERE gap_start < gap_end
GROUP BY gap_start, gap_end
