WITH messages AS (
    SELECT *, count(DISTINCT msg_partition) OVER (PARTITION BY invoice_no) AS partitions
    FROM $decode_event_messages d JOIN event_messages USING (msg_partition, msg_offset)
)
SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, last_offset - first_offset + 1 - count(*) AS missing_offsets,
       count(*) - count(msg_key) AS without_key,
       count(*) FILTER (msg_key <> encode(invoice_no)) AS wrong_key,
       count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT invoice_no) FILTER (partitions > 1) AS split_invoices
FROM messages
GROUP BY msg_partition
