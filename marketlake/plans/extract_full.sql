-- extract_full: every row and column of the geolocation source table.
SELECT * FROM src_geolocation
