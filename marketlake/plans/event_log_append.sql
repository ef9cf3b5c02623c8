-- event_log_append: one event per audit row.
SELECT strftime(load_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp,
       CASE WHEN status = 'success' THEN 'SUCCESS' ELSE 'ERROR' END AS event_type,
       CASE WHEN record_count IS NULL THEN 'load failed'
            ELSE 'loaded ' || CAST(record_count AS VARCHAR) END AS message,
       tablename AS "table"
FROM load_audit
