WITH s AS (
  SELECT p.product_id,
         CASE WHEN p.product_category_name IS NULL THEN 'no_category'
              WHEN t.product_category_name IS NULL THEN 'not_in_lookup'
              WHEN t.product_category_name_english IS NULL THEN 'no_english'
              ELSE 'translated' END AS status
  FROM products p LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
), i AS (SELECT product_id, COUNT(*) AS n FROM order_items GROUP BY product_id)
SELECT status, COUNT(*) AS n_products, CAST(COALESCE(SUM(i.n), 0) AS BIGINT) AS n_items
FROM s LEFT JOIN i ON i.product_id = s.product_id
GROUP BY status
