SELECT 'customers' AS "table", customer_id AS key_value, COUNT(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'sellers', seller_id, COUNT(*) FROM sellers WHERE seller_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'products', product_id, COUNT(*) FROM products WHERE product_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'product_category_name_translation', product_category_name, COUNT(*) FROM product_category_name_translation WHERE product_category_name IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'order_headers', order_id, COUNT(*) FROM order_headers WHERE order_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'order_items', order_id || '|' || CAST(order_item_id AS VARCHAR), COUNT(*) FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'order_payments', order_id || '|' || CAST(payment_sequential AS VARCHAR), COUNT(*) FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
