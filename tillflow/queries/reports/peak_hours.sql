SELECT weekday::INTEGER AS weekday, hour_of_day::INTEGER AS hour_of_day,
       count(event_id) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS sales_amount,
       (rank() OVER (ORDER BY count(DISTINCT invoice_no) DESC))::INTEGER AS peak_rank
FROM (SELECT * FROM range(1, 8) days(weekday), range(24) hours(hour_of_day))
LEFT JOIN $order_lines
  ON isodow(invoice_timestamp) = weekday AND hour(invoice_timestamp) = hour_of_day
GROUP BY 1, 2
