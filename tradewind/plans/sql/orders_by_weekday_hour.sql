SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, COUNT(*) AS n_orders
FROM order_headers WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
