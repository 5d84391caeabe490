SELECT msg_partition, msg_offset,
       CASE WHEN NOT decoded THEN 'not_json'
            WHEN tag IS NULL THEN 'no_tag'
            WHEN tag = 'complete' AND invoice_no IS NULL THEN 'marker_without_invoice'
            WHEN tag <> 'complete' AND invoice_timestamp IS NULL THEN 'bad_timestamp'
       END AS reason,
       invoice_no, octet_length(msg_value) AS value_bytes
FROM $topic_rows
WHERE reason IS NOT NULL
