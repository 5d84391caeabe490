SELECT msg_partition, msg_offset, msg_time, msg_time::DATE AS archive_date,
       sha256(msg_key) AS key_sha256, sha256(msg_value) AS value_sha256,
       octet_length(msg_value) AS value_bytes
FROM event_messages
