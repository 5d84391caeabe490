SELECT tag, count(*) AS message_count FROM $decode_event_messages GROUP BY tag
