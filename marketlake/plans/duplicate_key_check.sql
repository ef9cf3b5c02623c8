-- duplicate_key_check: merge keys occurring more than once within one landed batch
-- (customers and sellers after dropping exact repeats); keys with a NULL part ignored.
SELECT 'src_customers' AS table_name, landed_at, customer_id AS key_text, CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT * FROM src_customers) WHERE customer_id IS NOT NULL
GROUP BY landed_at, customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'src_sellers', landed_at, seller_id, CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM src_sellers) WHERE seller_id IS NOT NULL
GROUP BY landed_at, seller_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'src_orders', landed_at, order_id, CAST(COUNT(*) AS BIGINT)
FROM src_orders WHERE order_id IS NOT NULL
GROUP BY landed_at, order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'src_payments', landed_at, order_id || '|' || CAST(payment_sequential AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM src_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
GROUP BY landed_at, order_id, payment_sequential HAVING COUNT(*) > 1
UNION ALL
SELECT 'src_reviews', landed_at, review_id || '|' || order_id, CAST(COUNT(*) AS BIGINT)
FROM src_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY landed_at, review_id, order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'src_products', landed_at, product_id, CAST(COUNT(*) AS BIGINT)
FROM src_products WHERE product_id IS NOT NULL
GROUP BY landed_at, product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'src_order_items', landed_at, order_id || '|' || CAST(order_item_id AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM src_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY landed_at, order_id, order_item_id HAVING COUNT(*) > 1
