-- landing_archive: every landed payment row with its archive day and batch id.
SELECT * EXCLUDE (landed_at),
       CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS archive_date,
       strftime(landed_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS batch_id
FROM src_payments
