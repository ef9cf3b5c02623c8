-- daily_ingest_run: audit rows of the extract run of 2025-01-02 05:00 UTC for every
-- accepted manifest table; incremental tables land rows stamped after their watermark.
WITH accepted AS (
    SELECT DISTINCT tablename, lower(loadtype) AS load_type, watermark
    FROM load_manifest
    WHERE is_active = '1'
      AND (lower(loadtype) = 'full load' OR (lower(loadtype) = 'incremental' AND watermark IS NOT NULL))
), marks AS (
    SELECT a.tablename,
           COALESCE((SELECT MAX(x.high_watermark) FROM load_audit x
                     WHERE x.tablename = a.tablename AND x.status = 'success'),
                    TIMESTAMPTZ '1900-01-01 00:00:00+00') AS high_watermark
    FROM accepted a
), source AS (
    SELECT 'crm.customer' AS tablename, updated_at FROM src_customers
    UNION ALL SELECT 'crm.seller', updated_at FROM src_sellers
    UNION ALL SELECT 'sales.purchase_order', updated_at FROM src_orders
    UNION ALL SELECT 'logistics.geo_point', updated_at FROM src_geolocation
    UNION ALL SELECT 'sales.payment', updated_at FROM src_payments
    UNION ALL SELECT 'feedback.review', updated_at FROM src_reviews
    UNION ALL SELECT 'catalog.category', updated_at FROM src_categories
    UNION ALL SELECT 'catalog.product', updated_at FROM src_products
    UNION ALL SELECT 'sales.order_item', updated_at FROM src_order_items
), known AS (
    SELECT DISTINCT tablename FROM source
)
SELECT a.tablename, a.load_type,
       CASE WHEN k.tablename IS NULL THEN NULL
            WHEN a.load_type = 'full load'
            THEN (SELECT CAST(COUNT(*) AS BIGINT) FROM source s WHERE s.tablename = a.tablename)
            ELSE (SELECT CAST(COUNT(*) AS BIGINT) FROM source s
                  WHERE s.tablename = a.tablename AND s.updated_at > m.high_watermark) END AS record_count,
       CASE WHEN k.tablename IS NULL OR a.load_type = 'full load' THEN NULL
            ELSE COALESCE((SELECT MAX(s.updated_at) FROM source s
                           WHERE s.tablename = a.tablename AND s.updated_at > m.high_watermark),
                          m.high_watermark) END AS high_watermark,
       CASE WHEN k.tablename IS NULL THEN 'failed' ELSE 'success' END AS status
FROM accepted a JOIN marks m USING (tablename) LEFT JOIN known k USING (tablename)
