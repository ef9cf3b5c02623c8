-- orphan_reference_report: per relation, child rows with a reference, those matching
-- no parent key (any version), and child rows with a NULL reference.
-- uses: silver_orders, silver_order_items, silver_payments, silver_reviews, silver_products, silver_sellers, silver_customers
WITH rel AS (
    SELECT 'item_order' AS relation, i.order_id AS ref,
           EXISTS (SELECT 1 FROM silver_orders p WHERE p.order_id = i.order_id) AS found
    FROM silver_order_items i
    UNION ALL
    SELECT 'item_product', i.product_id,
           EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = i.product_id)
    FROM silver_order_items i
    UNION ALL
    SELECT 'item_seller', i.seller_id,
           EXISTS (SELECT 1 FROM silver_sellers p WHERE p.seller_id = i.seller_id)
    FROM silver_order_items i
    UNION ALL
    SELECT 'payment_order', c.order_id,
           EXISTS (SELECT 1 FROM silver_orders p WHERE p.order_id = c.order_id)
    FROM silver_payments c
    UNION ALL
    SELECT 'review_order', c.order_id,
           EXISTS (SELECT 1 FROM silver_orders p WHERE p.order_id = c.order_id)
    FROM silver_reviews c
    UNION ALL
    SELECT 'order_customer', c.customer_id,
           EXISTS (SELECT 1 FROM silver_customers p WHERE p.customer_id = c.customer_id)
    FROM silver_orders c
)
SELECT relation,
       CAST(COUNT(*) FILTER (WHERE ref IS NOT NULL) AS BIGINT) AS child_rows,
       CAST(COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT found) AS BIGINT) AS orphan_rows,
       CAST(COUNT(*) FILTER (WHERE ref IS NULL) AS BIGINT) AS null_refs
FROM rel GROUP BY relation
