-- Every message as a raw row, with its place in the order of arrival.
WITH events AS (
    SELECT * EXCLUDE (invoice_timestamp),
           CASE WHEN regexp_full_match(d.invoice_timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(d.invoice_timestamp, '%Y-%m-%dT%H:%M:%S')
           END AS invoice_timestamp,
           CASE WHEN regexp_full_match(original_invoice_timestamp,
                                       '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(original_invoice_timestamp, '%Y-%m-%dT%H:%M:%S')
           END AS org_invoice_timestamp,
           row_number() OVER (ORDER BY msg_offset, msg_partition) AS arrival
    FROM $decode_event_messages d JOIN event_messages USING (msg_partition, msg_offset)
)
SELECT * FROM $as_raw_rows
