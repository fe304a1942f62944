WITH per_product AS (
  SELECT COALESCE(t.product_category_name_english, '(unknown)') AS category, oi.product_id, COUNT(*) AS n_items
  FROM order_items oi
  JOIN products p ON p.product_id = oi.product_id
  LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
  GROUP BY 1, 2
), ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY n_items DESC, product_id ASC) AS INTEGER) AS rank,
         product_id, n_items
  FROM per_product
)
SELECT category, rank, product_id, n_items FROM ranked WHERE rank <= 3
