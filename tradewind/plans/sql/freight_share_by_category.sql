WITH a AS (
  SELECT COALESCE(t.product_category_name_english, '(unknown)') AS category, COUNT(*) AS n_items,
         SUM(oi.price) AS revenue, SUM(oi.freight_value) AS freight
  FROM order_items oi
  JOIN products p ON p.product_id = oi.product_id
  LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
  GROUP BY 1
)
SELECT category, n_items, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(freight AS DECIMAL(28,2)) AS freight,
       CASE WHEN revenue + freight > 0 THEN
         CAST(CAST((2 * CAST(freight * 100 AS HUGEINT) * 10000 + CAST((revenue + freight) * 100 AS HUGEINT))
              // (2 * CAST((revenue + freight) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS freight_pct
FROM a
ORDER BY category
