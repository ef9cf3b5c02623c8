-- watermark_gap_report: per incremental table and run, rows landed, rows stamped
-- no later than the previous run's start, and rows without a stamp.
WITH rows_ AS (
    SELECT 'src_customers' AS table_name, landed_at, updated_at FROM src_customers
    UNION ALL SELECT 'src_sellers', landed_at, updated_at FROM src_sellers
    UNION ALL SELECT 'src_orders', landed_at, updated_at FROM src_orders
    UNION ALL SELECT 'src_payments', landed_at, updated_at FROM src_payments
    UNION ALL SELECT 'src_reviews', landed_at, updated_at FROM src_reviews
    UNION ALL SELECT 'src_products', landed_at, updated_at FROM src_products
    UNION ALL SELECT 'src_order_items', landed_at, updated_at FROM src_order_items
), runs AS (
    SELECT table_name, landed_at,
           LAG(landed_at) OVER (PARTITION BY table_name ORDER BY landed_at) AS prev_run
    FROM (SELECT DISTINCT table_name, landed_at FROM rows_)
)
SELECT r.table_name, r.landed_at,
       CAST(COUNT(*) AS BIGINT) AS rows_landed,
       CAST(COUNT(*) FILTER (WHERE x.updated_at IS NOT NULL AND x.updated_at <= r.prev_run) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE x.updated_at IS NULL) AS BIGINT) AS null_stamp_rows
FROM rows_ x JOIN runs r ON r.table_name = x.table_name AND r.landed_at = x.landed_at
GROUP BY r.table_name, r.landed_at
