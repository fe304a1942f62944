WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
           upper(trim(geolocation_state)) AS state, count(*) AS n_rows
    FROM geolocation
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL AND geolocation_state IS NOT NULL
    GROUP BY ALL),
middles AS (SELECT state, median(lat::DOUBLE) AS mlat, median(lng::DOUBLE) AS mlng FROM points GROUP BY state),
found AS (
    SELECT points.*, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(lat::DOUBLE - mlat) / 2), 2)
        + cos(radians(lat::DOUBLE)) * cos(radians(mlat)) * pow(sin(radians(lng::DOUBLE - mlng) / 2), 2)))) AS km
    FROM points JOIN middles USING (state))
SELECT zip_prefix, lat, lng, state, n_rows, km FROM found WHERE km > 1000
