WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2
ORDER BY n_orders DESC, product_a ASC, product_b ASC
LIMIT 100
