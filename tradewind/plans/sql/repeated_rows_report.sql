SELECT "table", n_rows, n_distinct, n_rows - n_distinct AS n_extra FROM (
SELECT 'customers' AS "table", (SELECT COUNT(*) FROM customers) AS n_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS n_distinct
UNION ALL SELECT 'sellers', (SELECT COUNT(*) FROM sellers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers))
UNION ALL SELECT 'geolocation', (SELECT COUNT(*) FROM geolocation), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation))
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'product_category_name_translation', (SELECT COUNT(*) FROM product_category_name_translation), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_category_name_translation))
UNION ALL SELECT 'order_headers', (SELECT COUNT(*) FROM order_headers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers))
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'order_reviews', (SELECT COUNT(*) FROM order_reviews), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews))
) t
