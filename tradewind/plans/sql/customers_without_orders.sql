SELECT c.customer_id, c.customer_unique_id, c.customer_state
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customer_id = c.customer_id)
