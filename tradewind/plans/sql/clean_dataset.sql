WITH categories AS (
    SELECT p.*, coalesce((SELECT min(product_category_name) FROM product_category_name_translation t WHERE t.product_category_name = p.product_category_name),
                         (SELECT min(product_category_name) FROM product_category_name_translation t
                          WHERE lower(trim(t.product_category_name)) = lower(trim(p.product_category_name))), p.product_category_name) AS new
    FROM products p),
cleaned_customers AS (SELECT * REPLACE (upper(trim(customer_state)) AS customer_state) FROM customers),
cleaned_sellers AS (SELECT * REPLACE (upper(trim(seller_state)) AS seller_state) FROM sellers),
cleaned_geolocation AS (SELECT * REPLACE (upper(trim(geolocation_state)) AS geolocation_state) FROM geolocation),
cleaned_orders AS (SELECT * REPLACE (lower(trim(order_status)) AS order_status) FROM order_headers),
cleaned_products AS (SELECT * EXCLUDE (new) REPLACE (new AS product_category_name) FROM categories)
SELECT 'customers', 'customer_state', count(*) FROM customers WHERE customer_state <> upper(trim(customer_state))
UNION ALL SELECT 'sellers', 'seller_state', count(*) FROM sellers WHERE seller_state <> upper(trim(seller_state))
UNION ALL SELECT 'geolocation', 'geolocation_state', count(*) FROM geolocation WHERE geolocation_state <> upper(trim(geolocation_state))
UNION ALL SELECT 'order_headers', 'order_status', count(*) FROM order_headers WHERE order_status <> lower(trim(order_status))
UNION ALL SELECT 'products', 'product_category_name', count(*) FROM categories WHERE product_category_name <> new
UNION ALL SELECT 'customers', 'repeated_rows', (SELECT count(*) FROM cleaned_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned_customers))
UNION ALL SELECT 'sellers', 'repeated_rows', (SELECT count(*) FROM cleaned_sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned_sellers))
UNION ALL SELECT 'geolocation', 'repeated_rows', (SELECT count(*) FROM cleaned_geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned_geolocation))
UNION ALL SELECT 'order_headers', 'repeated_rows', (SELECT count(*) FROM cleaned_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned_orders))
UNION ALL SELECT 'products', 'repeated_rows', (SELECT count(*) FROM cleaned_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned_products))
UNION ALL SELECT 'product_category_name_translation', 'repeated_rows',
    (SELECT count(*) FROM product_category_name_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category_name_translation))
UNION ALL SELECT 'order_items', 'repeated_rows', (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'order_payments', 'repeated_rows', (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'order_reviews', 'repeated_rows', (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))
