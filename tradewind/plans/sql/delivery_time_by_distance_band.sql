WITH g AS (
  SELECT DISTINCT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat AS lat, geolocation_lng AS lng
  FROM geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
), cen AS (SELECT zip_prefix, AVG(CAST(lat AS DOUBLE)) AS lat, AVG(CAST(lng AS DOUBLE)) AS lng FROM g GROUP BY 1),
legs AS (
  SELECT x.order_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(cc.lat - sc.lat) / 2), 2)
           + cos(radians(sc.lat)) * cos(radians(cc.lat)) * pow(sin(radians(cc.lng - sc.lng) / 2), 2)))) AS km
  FROM (SELECT DISTINCT order_id, seller_id FROM order_items) x
  LEFT JOIN sellers s ON s.seller_id = x.seller_id
  LEFT JOIN cen sc ON sc.zip_prefix = s.seller_zip_code_prefix
  JOIN order_headers o ON o.order_id = x.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN cen cc ON cc.zip_prefix = c.customer_zip_code_prefix
), per_order AS (
  SELECT order_id, MAX(km) AS km, SUM(CASE WHEN km IS NULL THEN 1 ELSE 0 END) AS unknown FROM legs GROUP BY 1
), d AS (
  SELECT CASE WHEN p.unknown > 0 OR p.km IS NULL THEN 'unknown'
              WHEN p.km < 100 THEN '<100' WHEN p.km < 500 THEN '100-499'
              WHEN p.km < 1000 THEN '500-999' WHEN p.km < 2000 THEN '1000-1999' ELSE '>=2000' END AS distance_band,
         CAST(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) AS HUGEINT) AS us,
         CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late
  FROM order_headers o JOIN per_order p ON p.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
), a AS (
  SELECT distance_band, COUNT(*) AS n_orders, SUM(us) AS s, CAST(COUNT(*) AS HUGEINT) * 86400000000 AS k,
         CAST(SUM(late) AS BIGINT) AS n_late
  FROM d GROUP BY 1
)
SELECT distance_band, n_orders,
       CAST(CAST(sign(s) * ((2 * abs(s) * 100 + k) // (2 * k)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_days,
       n_late,
       CAST(CAST((2 * CAST(n_late AS HUGEINT) * 10000 + n_orders) // (2 * CAST(n_orders AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS late_pct
FROM a
