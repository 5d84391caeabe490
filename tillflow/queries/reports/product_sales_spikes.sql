WITH days AS (
    SELECT stock_code, invoice_date, sum(quantity) AS units FROM $order_lines
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0
    GROUP BY ALL
), baselines AS (
    SELECT d.*, sum(b.units) AS total, 28 * sum(b.units * b.units) - total * total AS spread
    FROM days d JOIN days b
      ON b.stock_code = d.stock_code AND d.invoice_date - b.invoice_date BETWEEN 1 AND 28
    GROUP BY d.stock_code, d.invoice_date, d.units
    HAVING count(*) >= 4
)
SELECT stock_code, invoice_date AS order_date, units::BIGINT AS units, total / 28 AS baseline_mean,
       sqrt(spread) / 28 AS baseline_stddev, (28 * units - total) / sqrt(spread) AS z_score
FROM baselines
WHERE spread > 0 AND 28 * units > total
  AND (28 * units - total) * (28 * units - total) > 16 * spread
