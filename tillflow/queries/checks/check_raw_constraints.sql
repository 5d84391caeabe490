SELECT load_run_id, count(*) AS row_count, count(*) FILTER (copies > 1) AS repeated_id,
       count(*) FILTER (coalesce(event_type, '') NOT IN ('order', 'cancel')) AS bad_type,
       count(*) FILTER (event_type IN ('order', 'cancel')
                        AND (event_type = 'cancel') <> (invoice_no LIKE 'C%')) AS type_mismatch,
       count(*) FILTER (invoice_timestamp IS NULL OR invoice_date IS NULL) AS undated,
       count(*) FILTER (invoice_timestamp::DATE <> invoice_date) AS date_mismatch,
       count(*) FILTER (invoice_no IS NULL OR stock_code IS NULL) AS missing_key,
       count(*) FILTER (quantity IS NULL OR unit_price IS NULL) AS missing_number,
       greatest(repeated_id, bad_type, type_mismatch, undated, date_mismatch, missing_key,
                missing_number) = 0 AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM raw_events)
GROUP BY load_run_id
