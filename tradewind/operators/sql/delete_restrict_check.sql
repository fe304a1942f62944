SELECT 'customers' AS parent_table, o.customer_id AS parent_key, 'order_headers' AS child_table, o.order_id AS child_key
FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id WHERE c.customer_state = 'RR'
UNION ALL
SELECT 'sellers', i.seller_id, 'order_items', i.order_id || '|' || CAST(i.order_item_id AS VARCHAR)
FROM order_items i JOIN sellers s ON s.seller_id = i.seller_id WHERE s.seller_state = 'AC'
UNION ALL
SELECT 'products', i.product_id, 'order_items', i.order_id || '|' || CAST(i.order_item_id AS VARCHAR)
FROM order_items i JOIN products p ON p.product_id = i.product_id WHERE p.product_category_name = 'consoles'
