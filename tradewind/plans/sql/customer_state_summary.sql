WITH cs AS (SELECT customer_state, COUNT(*) AS n_customers FROM customers GROUP BY customer_state),
os AS (
  SELECT c.customer_state, o.order_id FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
),
ords AS (SELECT customer_state, COUNT(*) AS n_orders FROM os GROUP BY customer_state),
rev AS (SELECT os.customer_state, SUM(oi.price) AS revenue FROM os JOIN order_items oi ON oi.order_id = os.order_id GROUP BY 1),
rv AS (SELECT os.customer_state, CAST(SUM(r.review_score) AS HUGEINT) AS s, CAST(COUNT(r.review_score) AS HUGEINT) AS k
       FROM os JOIN order_reviews r ON r.order_id = os.order_id GROUP BY 1)
SELECT cs.customer_state, cs.n_customers, COALESCE(ords.n_orders, 0) AS n_orders,
       CAST(rev.revenue AS DECIMAL(28,2)) AS revenue,
       CASE WHEN rv.k > 0 THEN CAST(CAST((2 * rv.s * 100 + rv.k) // (2 * rv.k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_score
FROM cs
LEFT JOIN ords ON ords.customer_state IS NOT DISTINCT FROM cs.customer_state
LEFT JOIN rev ON rev.customer_state IS NOT DISTINCT FROM cs.customer_state
LEFT JOIN rv ON rv.customer_state IS NOT DISTINCT FROM cs.customer_state
ORDER BY n_orders DESC, cs.customer_state ASC NULLS LAST
