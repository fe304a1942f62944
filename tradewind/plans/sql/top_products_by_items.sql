SELECT product_id, COUNT(*) AS n_items
FROM order_items
GROUP BY product_id
ORDER BY n_items DESC, product_id ASC
LIMIT 20
