SELECT *, CASE WHEN interval_start IS NOT NULL AND interval_end IS NOT NULL THEN (
              SELECT count(*) FROM raw_events
              WHERE invoice_timestamp >= interval_start AND invoice_timestamp < interval_end
          ) END AS interval_count
FROM $requested_intervals
