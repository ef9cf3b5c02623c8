-- medallion_refresh: row counts of the nine silver tables and seven marts.
-- uses: silver_customers, silver_sellers, silver_orders, silver_geolocation, silver_payments, silver_reviews, silver_categories, silver_products, silver_order_items, category_ranking, seller_ranking, order_revenue, review_satisfaction, delivery_by_state, payment_cancellation, monthly_performance
SELECT 'silver_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM silver_customers
UNION ALL SELECT 'silver_sellers', COUNT(*) FROM silver_sellers
UNION ALL SELECT 'silver_orders', COUNT(*) FROM silver_orders
UNION ALL SELECT 'silver_geolocation', COUNT(*) FROM silver_geolocation
UNION ALL SELECT 'silver_payments', COUNT(*) FROM silver_payments
UNION ALL SELECT 'silver_reviews', COUNT(*) FROM silver_reviews
UNION ALL SELECT 'silver_categories', COUNT(*) FROM silver_categories
UNION ALL SELECT 'silver_products', COUNT(*) FROM silver_products
UNION ALL SELECT 'silver_order_items', COUNT(*) FROM silver_order_items
UNION ALL SELECT 'category_ranking', COUNT(*) FROM category_ranking
UNION ALL SELECT 'seller_ranking', COUNT(*) FROM seller_ranking
UNION ALL SELECT 'order_revenue', COUNT(*) FROM order_revenue
UNION ALL SELECT 'review_satisfaction', COUNT(*) FROM review_satisfaction
UNION ALL SELECT 'delivery_by_state', COUNT(*) FROM delivery_by_state
UNION ALL SELECT 'payment_cancellation', COUNT(*) FROM payment_cancellation
UNION ALL SELECT 'monthly_performance', COUNT(*) FROM monthly_performance
