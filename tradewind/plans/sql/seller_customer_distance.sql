WITH g AS (
  SELECT DISTINCT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat AS lat, geolocation_lng AS lng
  FROM geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
), cen AS (SELECT zip_prefix, AVG(CAST(lat AS DOUBLE)) AS lat, AVG(CAST(lng AS DOUBLE)) AS lng FROM g GROUP BY 1),
d AS (
  SELECT s.seller_state, c.customer_state,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(cc.lat - sc.lat) / 2), 2)
           + cos(radians(sc.lat)) * cos(radians(cc.lat)) * pow(sin(radians(cc.lng - sc.lng) / 2), 2)))) AS km
  FROM order_items oi
  JOIN sellers s ON s.seller_id = oi.seller_id
  JOIN order_headers o ON o.order_id = oi.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN cen sc ON sc.zip_prefix = s.seller_zip_code_prefix
  JOIN cen cc ON cc.zip_prefix = c.customer_zip_code_prefix
)
SELECT seller_state, customer_state, COUNT(*) AS n_items, AVG(km) AS avg_km, MAX(km) AS max_km
FROM d GROUP BY 1, 2
