-- table_freshness: per incremental table, its newest batch and the rows in it, the
-- newest landed stamp, the last successful audited load, and the hours its newest
-- batch trails the newest batch of any table.
WITH landed AS (
    SELECT 'crm.customer' AS tablename, landed_at, updated_at FROM src_customers
    UNION ALL SELECT 'crm.seller', landed_at, updated_at FROM src_sellers
    UNION ALL SELECT 'sales.purchase_order', landed_at, updated_at FROM src_orders
    UNION ALL SELECT 'sales.payment', landed_at, updated_at FROM src_payments
    UNION ALL SELECT 'feedback.review', landed_at, updated_at FROM src_reviews
    UNION ALL SELECT 'catalog.product', landed_at, updated_at FROM src_products
    UNION ALL SELECT 'sales.order_item', landed_at, updated_at FROM src_order_items
), per_table AS (
    SELECT tablename, MAX(landed_at) AS last_landed_at, MAX(updated_at) AS newest_updated_at
    FROM landed GROUP BY tablename
)
SELECT t.tablename, t.last_landed_at,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM landed l
        WHERE l.tablename = t.tablename AND l.landed_at = t.last_landed_at) AS last_batch_rows,
       t.newest_updated_at,
       (SELECT MAX(a.load_timestamp) FROM load_audit a
        WHERE a.tablename = t.tablename AND a.status = 'success') AS last_success_at,
       (epoch_us(MAX(t.last_landed_at) OVER ()) - epoch_us(t.last_landed_at)) / 3600000000.0 AS hours_behind
FROM per_table t
