WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month FROM $purchases
), active AS (
    SELECT customer_id, min(month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, month) AS month_offset
    FROM months
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month,
                                               (SELECT max(month) FROM months)))) AS month_offset
    FROM active
    GROUP BY cohort_month
)
SELECT cohort_month, month_offset::INTEGER AS month_offset, cohort_size,
       count(customer_id) AS active_customers, count(customer_id) / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_month, month_offset)
GROUP BY 1, 2, 3
