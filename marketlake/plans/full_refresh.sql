-- full_refresh: the geolocation snapshot reloaded from its latest full extract.
-- uses: silver_geolocation
SELECT * FROM silver_geolocation
