WITH d AS (
  SELECT CASE WHEN p.product_weight_g IS NULL THEN 'unknown'
              WHEN p.product_weight_g < 500 THEN '0-499'
              WHEN p.product_weight_g < 2000 THEN '500-1999'
              WHEN p.product_weight_g < 10000 THEN '2000-9999'
              ELSE '>=10000' END AS weight_band,
         oi.freight_value, oi.price
  FROM order_items oi JOIN products p ON p.product_id = oi.product_id
), a AS (
  SELECT weight_band, COUNT(*) AS n_items,
         CAST(SUM(freight_value) * 100 AS HUGEINT) AS fc, CAST(COUNT(freight_value) AS HUGEINT) AS fk,
         CAST(SUM(price) * 100 AS HUGEINT) AS pc, CAST(COUNT(price) AS HUGEINT) AS pk
  FROM d GROUP BY 1
)
SELECT weight_band, n_items,
       CASE WHEN fk > 0 THEN CAST(CAST(sign(fc) * ((2 * abs(fc) + fk) // (2 * fk)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_freight,
       CASE WHEN pk > 0 THEN CAST(CAST(sign(pc) * ((2 * abs(pc) + pk) // (2 * pk)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_price
FROM a
