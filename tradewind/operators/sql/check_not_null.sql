SELECT 'customers' AS "table", 'customer_id' AS "column", COALESCE(customer_id, '') AS row_key FROM customers WHERE customer_id IS NULL
UNION ALL SELECT 'sellers', 'seller_id', COALESCE(seller_id, '') FROM sellers WHERE seller_id IS NULL
UNION ALL SELECT 'products', 'product_id', COALESCE(product_id, '') FROM products WHERE product_id IS NULL
UNION ALL SELECT 'product_category_name_translation', 'product_category_name', COALESCE(product_category_name, '') FROM product_category_name_translation WHERE product_category_name IS NULL
UNION ALL SELECT 'order_headers', 'order_id', COALESCE(order_id, '') FROM order_headers WHERE order_id IS NULL
UNION ALL SELECT 'order_headers', 'customer_id', COALESCE(order_id, '') FROM order_headers WHERE customer_id IS NULL
UNION ALL SELECT 'order_items', 'order_id', COALESCE(order_id, '') || '|' || COALESCE(CAST(order_item_id AS VARCHAR), '') FROM order_items WHERE order_id IS NULL
UNION ALL SELECT 'order_items', 'order_item_id', COALESCE(order_id, '') || '|' || COALESCE(CAST(order_item_id AS VARCHAR), '') FROM order_items WHERE order_item_id IS NULL
UNION ALL SELECT 'order_items', 'product_id', COALESCE(order_id, '') || '|' || COALESCE(CAST(order_item_id AS VARCHAR), '') FROM order_items WHERE product_id IS NULL
UNION ALL SELECT 'order_items', 'seller_id', COALESCE(order_id, '') || '|' || COALESCE(CAST(order_item_id AS VARCHAR), '') FROM order_items WHERE seller_id IS NULL
UNION ALL SELECT 'order_payments', 'order_id', COALESCE(order_id, '') || '|' || COALESCE(CAST(payment_sequential AS VARCHAR), '') FROM order_payments WHERE order_id IS NULL
UNION ALL SELECT 'order_payments', 'payment_sequential', COALESCE(order_id, '') || '|' || COALESCE(CAST(payment_sequential AS VARCHAR), '') FROM order_payments WHERE payment_sequential IS NULL
