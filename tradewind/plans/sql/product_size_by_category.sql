WITH d AS (
  SELECT COALESCE(t.product_category_name_english, '(unknown)') AS category,
         CAST(p.product_weight_g AS HUGEINT) AS w,
         CAST(p.product_length_cm AS HUGEINT) * p.product_height_cm * p.product_width_cm AS v,
         CAST(p.product_photos_qty AS HUGEINT) AS ph
  FROM products p
  LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
), a AS (
  SELECT category, COUNT(*) AS n_products, SUM(w) AS ws, COUNT(w) AS wk, SUM(v) AS vs, COUNT(v) AS vk,
         SUM(ph) AS ps, COUNT(ph) AS pk
  FROM d GROUP BY 1
)
SELECT category, n_products,
       CASE WHEN wk > 0 THEN CAST(CAST(sign(ws) * ((2 * abs(ws) * 100 + wk) // (2 * wk)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_weight_g,
       CASE WHEN vk > 0 THEN CAST(CAST(sign(vs) * ((2 * abs(vs) * 100 + vk) // (2 * vk)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_volume_cm3,
       CASE WHEN pk > 0 THEN CAST(CAST(sign(ps) * ((2 * abs(ps) * 100 + pk) // (2 * pk)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_photos
FROM a
