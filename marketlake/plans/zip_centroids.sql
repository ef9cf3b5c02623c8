-- zip_centroids: mean coordinate per zip prefix over usable, distinct, valid points.
-- uses: silver_geolocation
SELECT geolocation_zip_code_prefix AS zip_code_prefix, CAST(COUNT(*) AS BIGINT) AS points,
       AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
FROM (SELECT DISTINCT * FROM silver_geolocation WHERE is_valid)
WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
  AND NOT (geolocation_lat = 0 AND geolocation_lng = 0)
GROUP BY geolocation_zip_code_prefix
