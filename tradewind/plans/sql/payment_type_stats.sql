WITH agg AS (
  SELECT payment_type, COUNT(*) AS cnt,
         CAST(SUM(payment_value) * 100 AS HUGEINT) AS cents,
         CAST(COUNT(payment_value) AS HUGEINT) AS k,
         MIN(payment_value) AS min_payment, MAX(payment_value) AS max_payment
  FROM order_payments GROUP BY payment_type
)
SELECT payment_type, cnt,
       CASE WHEN k > 0 THEN CAST(CAST(sign(cents) * ((2 * abs(cents) + k) // (2 * k)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_payment,
       min_payment, max_payment
FROM agg
ORDER BY cnt DESC, payment_type ASC NULLS LAST
