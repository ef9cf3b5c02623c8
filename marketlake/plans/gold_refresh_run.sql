-- gold_refresh_run: row counts of the seven published marts.
-- uses: category_ranking, seller_ranking, order_revenue, review_satisfaction, delivery_by_state, payment_cancellation, monthly_performance
SELECT 'category_ranking' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM category_ranking
UNION ALL SELECT 'seller_ranking', COUNT(*) FROM seller_ranking
UNION ALL SELECT 'order_revenue', COUNT(*) FROM order_revenue
UNION ALL SELECT 'review_satisfaction', COUNT(*) FROM review_satisfaction
UNION ALL SELECT 'delivery_by_state', COUNT(*) FROM delivery_by_state
UNION ALL SELECT 'payment_cancellation', COUNT(*) FROM payment_cancellation
UNION ALL SELECT 'monthly_performance', COUNT(*) FROM monthly_performance
