WITH items AS (
    SELECT c.customer_state, coalesce(t.product_category_name_english, '(unknown)') AS category
    FROM order_items i, order_headers o, customers c, products p
    LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_id = i.order_id AND c.customer_id = o.customer_id AND p.product_id = i.product_id),
counts AS (SELECT customer_state, category, count(*) AS n FROM items GROUP BY ALL)
SELECT customer_state, category, n AS n_items, (sum(n) OVER (PARTITION BY customer_state))::BIGINT AS state_items
FROM counts
QUALIFY row_number() OVER (PARTITION BY customer_state ORDER BY n DESC, category) = 1
