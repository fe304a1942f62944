SELECT COALESCE(t.product_category_name_english, '(unknown)') AS category,
       date_trunc('month', o.order_purchase_timestamp) AS month,
       COUNT(*) AS n_items, CAST(SUM(oi.price) AS DECIMAL(28,2)) AS revenue
FROM order_items oi
JOIN products p ON p.product_id = oi.product_id
JOIN order_headers o ON o.order_id = oi.order_id
LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
GROUP BY 1, 2
