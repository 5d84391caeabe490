-- Raw orders and cancellations with their amounts.
SELECT *, coalesce(abs(CAST(quantity AS BIGINT) * unit_price), 0) AS amount,
       CASE WHEN event_type = 'order' THEN amount ELSE 0 END AS order_amount,
       amount - order_amount AS cancel_amount,
       order_amount - cancel_amount AS net
FROM raw_events
WHERE event_type IN ('order', 'cancel')
