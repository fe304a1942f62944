SELECT s.seller_state, c.customer_state, COUNT(*) AS n_items,
       CAST(SUM(oi.price) AS DECIMAL(28,2)) AS revenue,
       s.seller_state = c.customer_state AS same_state
FROM order_items oi
JOIN sellers s ON s.seller_id = oi.seller_id
JOIN order_headers o ON o.order_id = oi.order_id
JOIN customers c ON c.customer_id = o.customer_id
GROUP BY s.seller_state, c.customer_state
