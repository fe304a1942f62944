WITH a AS (
  SELECT c.customer_state, COUNT(*) AS n_delivered,
         CAST(SUM(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END) AS BIGINT) AS n_late
  FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
  GROUP BY 1
)
SELECT customer_state, n_delivered, n_late,
       CAST(CAST((2 * CAST(n_late AS HUGEINT) * 10000 + n_delivered) // (2 * CAST(n_delivered AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS late_pct
FROM a
ORDER BY late_pct DESC, customer_state ASC NULLS LAST
