-- extract_incremental: order source rows stamped strictly after 2024-06-30 05:00 UTC.
SELECT * EXCLUDE (landed_at) FROM src_orders
WHERE updated_at > TIMESTAMPTZ '2024-06-30 05:00:00+00'
