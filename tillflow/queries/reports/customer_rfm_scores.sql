WITH customers AS (
    SELECT customer_id,
           (max(max(invoice_date)) OVER () - max(invoice_date))::INTEGER AS recency_days,
           count(DISTINCT invoice_no) AS frequency, sum(amount)::DECIMAL(18, 2) AS monetary
    FROM $purchases
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers
