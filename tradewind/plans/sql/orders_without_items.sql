SELECT o.order_id, o.order_status, o.order_purchase_timestamp
FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_items oi WHERE oi.order_id = o.order_id)
