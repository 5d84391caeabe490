WITH gaps AS (
    SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)
                  AS gap,
           max(invoice_date) OVER () AS today
    FROM (SELECT DISTINCT customer_id, invoice_date FROM $purchases)
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap,
       median(gap::DOUBLE) AS median_gap, max(gap)::INTEGER AS max_gap,
       (today - max(invoice_date))::INTEGER AS days_since_last, days_since_last > max_gap AS overdue
FROM gaps
GROUP BY customer_id, today
HAVING count(*) >= 2
