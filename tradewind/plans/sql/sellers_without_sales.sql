SELECT s.seller_id, s.seller_city, s.seller_state
FROM sellers s
WHERE NOT EXISTS (SELECT 1 FROM order_items oi WHERE oi.seller_id = s.seller_id)
