-- landing_write: the review rows read back from their landing folder are the source rows.
SELECT * EXCLUDE (landed_at) FROM src_reviews
