-- silver_refresh_run: rows, valid rows and active rows of the nine silver tables.
-- uses: silver_customers, silver_sellers, silver_orders, silver_geolocation, silver_payments, silver_reviews, silver_categories, silver_products, silver_order_items
SELECT 'silver_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE is_valid) AS BIGINT) AS valid_count,
       CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active_count FROM silver_customers
UNION ALL SELECT 'silver_sellers', COUNT(*), COUNT(*) FILTER (WHERE is_valid), COUNT(*) FILTER (WHERE is_active) FROM silver_sellers
UNION ALL SELECT 'silver_orders', COUNT(*), COUNT(*) FILTER (WHERE is_valid), NULL FROM silver_orders
UNION ALL SELECT 'silver_geolocation', COUNT(*), COUNT(*) FILTER (WHERE is_valid), NULL FROM silver_geolocation
UNION ALL SELECT 'silver_payments', COUNT(*), COUNT(*) FILTER (WHERE is_valid), NULL FROM silver_payments
UNION ALL SELECT 'silver_reviews', COUNT(*), COUNT(*) FILTER (WHERE is_valid), NULL FROM silver_reviews
UNION ALL SELECT 'silver_categories', COUNT(*), COUNT(*) FILTER (WHERE is_valid), NULL FROM silver_categories
UNION ALL SELECT 'silver_products', COUNT(*), COUNT(*) FILTER (WHERE is_valid), COUNT(*) FILTER (WHERE is_active) FROM silver_products
UNION ALL SELECT 'silver_order_items', COUNT(*), COUNT(*) FILTER (WHERE is_valid), NULL FROM silver_order_items
