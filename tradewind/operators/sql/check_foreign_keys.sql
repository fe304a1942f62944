SELECT 'order_headers.customer_id' AS "constraint", customer_id AS missing_value, COUNT(*) AS n_rows FROM order_headers c
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id) GROUP BY 2
UNION ALL SELECT 'order_items.order_id', order_id, COUNT(*) FROM order_items c
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id) GROUP BY 2
UNION ALL SELECT 'order_items.product_id', product_id, COUNT(*) FROM order_items c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) GROUP BY 2
UNION ALL SELECT 'order_items.seller_id', seller_id, COUNT(*) FROM order_items c
  WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id) GROUP BY 2
UNION ALL SELECT 'order_payments.order_id', order_id, COUNT(*) FROM order_payments c
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id) GROUP BY 2
UNION ALL SELECT 'order_reviews.order_id', order_id, COUNT(*) FROM order_reviews c
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id) GROUP BY 2
UNION ALL SELECT 'products.product_category_name', product_category_name, COUNT(*) FROM products c
  WHERE product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_category_name_translation p WHERE p.product_category_name = c.product_category_name) GROUP BY 2
