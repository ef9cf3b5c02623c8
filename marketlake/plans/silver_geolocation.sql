-- silver_geolocation: the latest full extract, every row kept, validity-flagged.
SELECT *,
       geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
       AND geolocation_lng IS NOT NULL AND geolocation_city IS NOT NULL
       AND geolocation_state IS NOT NULL AS is_valid
FROM src_geolocation
