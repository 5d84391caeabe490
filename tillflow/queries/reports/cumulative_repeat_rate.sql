WITH invoices AS (
    SELECT customer_id, invoice_no, min(invoice_date) AS first_day FROM $purchases GROUP BY ALL
), so_far AS (
    SELECT invoice_date, customer_id, count(*) AS invoices
    FROM (SELECT DISTINCT invoice_date FROM $purchases) JOIN invoices ON first_day <= invoice_date
    GROUP BY ALL
)
SELECT invoice_date AS order_date, count(*) AS total_customer_cnt,
       count(*) FILTER (invoices >= 2) AS repeat_customer_cnt,
       round(repeat_customer_cnt / total_customer_cnt * 100, 2) AS repeat_customer_rate
FROM so_far
GROUP BY invoice_date
