WITH per_state AS (
  SELECT c.customer_state,
         CAST(SUM(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date)) AS HUGEINT) AS micros,
         CAST(COUNT(o.order_purchase_timestamp) AS HUGEINT) * 86400000000 AS den
  FROM order_headers o
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL
  GROUP BY c.customer_state
)
SELECT customer_state,
       CASE WHEN den > 0 THEN
         CAST(CAST(sign(micros) * ((2 * abs(micros) * 100 + den) // (2 * den)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))
       END AS avg_days
FROM per_state
ORDER BY avg_days ASC NULLS LAST, customer_state ASC NULLS LAST
