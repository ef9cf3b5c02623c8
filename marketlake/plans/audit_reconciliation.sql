-- audit_reconciliation: successful audit rows of the incremental tables beside the
-- rows landed within the hour before each audit time.
WITH audit AS (
    SELECT DISTINCT tablename, load_type, record_count, load_timestamp, status, high_watermark
    FROM load_audit
    WHERE status = 'success'
      AND tablename IN ('crm.customer', 'crm.seller', 'sales.purchase_order', 'sales.payment',
                        'feedback.review', 'catalog.product', 'sales.order_item')
), landed AS (
    SELECT 'crm.customer' AS tablename, landed_at FROM src_customers
    UNION ALL SELECT 'crm.seller', landed_at FROM src_sellers
    UNION ALL SELECT 'sales.purchase_order', landed_at FROM src_orders
    UNION ALL SELECT 'sales.payment', landed_at FROM src_payments
    UNION ALL SELECT 'feedback.review', landed_at FROM src_reviews
    UNION ALL SELECT 'catalog.product', landed_at FROM src_products
    UNION ALL SELECT 'sales.order_item', landed_at FROM src_order_items
), per_run AS (
    SELECT a.tablename, a.load_timestamp, MAX(a.record_count) AS audited_count,
           (SELECT COUNT(*) FROM landed l
            WHERE l.tablename = a.tablename
              AND l.landed_at BETWEEN a.load_timestamp - INTERVAL 1 HOUR AND a.load_timestamp) AS landed_count
    FROM audit a GROUP BY a.tablename, a.load_timestamp
)
SELECT tablename, load_timestamp, CAST(audited_count AS BIGINT) AS audited_count,
       CAST(landed_count AS BIGINT) AS landed_count,
       CAST(landed_count - audited_count AS BIGINT) AS difference
FROM per_run
