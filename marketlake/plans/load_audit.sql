-- load_audit: one audit row per landed order batch.
SELECT 'sales.purchase_order' AS tablename, 'incremental' AS load_type,
       CAST(COUNT(*) AS BIGINT) AS record_count, landed_at AS load_timestamp,
       'success' AS status, MAX(updated_at) AS high_watermark
FROM src_orders GROUP BY landed_at
