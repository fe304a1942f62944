WITH g AS (
  SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat AS lat, geolocation_lng AS lng, geolocation_state AS state
  FROM geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
), pts AS (
  SELECT zip_prefix, COUNT(*) AS n_points, CAST(SUM(n) AS BIGINT) AS n_rows, AVG(CAST(lat AS DOUBLE)) AS lat, AVG(CAST(lng AS DOUBLE)) AS lng
  FROM (SELECT zip_prefix, lat, lng, COUNT(*) AS n FROM g GROUP BY 1, 2, 3) x GROUP BY 1
), st AS (
  SELECT zip_prefix, state FROM (
    SELECT zip_prefix, state, row_number() OVER (PARTITION BY zip_prefix ORDER BY COUNT(*) DESC, state ASC) AS rn
    FROM g WHERE state IS NOT NULL GROUP BY 1, 2) y WHERE rn = 1
)
SELECT pts.zip_prefix, n_points, n_rows, lat, lng, st.state
FROM pts LEFT JOIN st USING (zip_prefix)
