SELECT msg_partition, msg_offset, invoice_no, m.stock_code, m.customer_id,
       c.customer_id IS NOT NULL AS known_customer, total_order_count,
       coalesce(total_order_count >= 2, false) AS is_repeat,
       p.stock_code IS NOT NULL AS known_product, latest_unit_price
FROM $decode_event_messages m
LEFT JOIN $build_dim_customer c ON c.customer_id = m.customer_id
LEFT JOIN $build_dim_product p ON p.stock_code = m.stock_code
WHERE tag <> 'complete'
