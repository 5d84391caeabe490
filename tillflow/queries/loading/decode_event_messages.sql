WITH texts AS (
    SELECT msg_partition, msg_offset, try(decode(msg_value)) AS text FROM event_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN
                  CASE WHEN json_type(text) = 'OBJECT' THEN CAST(text AS JSON) END END AS j
    FROM texts
)
SELECT msg_partition, msg_offset, j IS NOT NULL AS decoded,
       j ->> 'tag' AS tag, j ->> 'event_id' AS event_id, j ->> 'event_type' AS event_type,
       j ->> 'invoice_no' AS invoice_no, j ->> 'stock_code' AS stock_code,
       j ->> 'category' AS category, j ->> 'description' AS description,
       CASE WHEN json_type(j, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> 'quantity' AS INTEGER) END AS quantity,
       CASE WHEN json_type(j, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(j ->> 'unit_price' AS DECIMAL(10, 2)) END AS unit_price,
       j ->> 'customer_id' AS customer_id, j ->> 'country' AS country,
       j ->> 'original_invoice_timestamp' AS original_invoice_timestamp,
       j ->> 'invoice_timestamp' AS invoice_timestamp,
       j ->> 'target_date' AS target_date, j ->> 'target_time' AS target_time
FROM objects
