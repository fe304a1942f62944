SELECT date_trunc('month', order_purchase_timestamp) AS month, order_status, COUNT(*) AS n_orders
FROM order_headers GROUP BY 1, 2
