WITH a AS (
  SELECT payment_type, payment_installments, COUNT(*) AS cnt,
         SUM(payment_value) AS total, CAST(SUM(payment_value) * 100 AS HUGEINT) AS cents,
         CAST(COUNT(payment_value) AS HUGEINT) AS k
  FROM order_payments GROUP BY 1, 2
)
SELECT payment_type, payment_installments, cnt,
       CASE WHEN k > 0 THEN CAST(CAST(sign(cents) * ((2 * abs(cents) + k) // (2 * k)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_value,
       CAST(total AS DECIMAL(28,2)) AS total_value
FROM a
