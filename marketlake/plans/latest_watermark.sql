-- latest_watermark: per manifest table, the last successful load time and the newest
-- landed stamp, 1900-01-01 when there is none.
SELECT m.tablename,
       COALESCE((SELECT MAX(a.load_timestamp) FROM load_audit a
                 WHERE a.tablename = m.tablename AND a.status = 'success'),
                TIMESTAMPTZ '1900-01-01 00:00:00+00') AS load_watermark,
       COALESCE((SELECT MAX(a.high_watermark) FROM load_audit a
                 WHERE a.tablename = m.tablename AND a.status = 'success'),
                TIMESTAMPTZ '1900-01-01 00:00:00+00') AS high_watermark
FROM (SELECT DISTINCT tablename FROM load_manifest WHERE tablename IS NOT NULL) m
