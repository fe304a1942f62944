SELECT date_trunc('month', o.order_purchase_timestamp) AS month,
       COUNT(DISTINCT oi.order_id) AS n_orders, COUNT(*) AS n_items,
       CAST(SUM(oi.price) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(oi.freight_value) AS DECIMAL(28,2)) AS freight
FROM order_items oi JOIN order_headers o ON o.order_id = oi.order_id
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
