WITH d AS (
  SELECT c.customer_state, COALESCE(t.product_category_name_english, '(unknown)') AS category, oi.price
  FROM order_items oi
  JOIN order_headers o ON o.order_id = oi.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN products p ON p.product_id = oi.product_id
  LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
)
SELECT CASE grouping(customer_state, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       customer_state, category, COUNT(*) AS n_items, CAST(SUM(price) AS DECIMAL(28,2)) AS revenue
FROM d
GROUP BY ROLLUP (customer_state, category)
