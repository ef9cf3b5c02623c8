-- seller_delivery_performance: per seller linked by a valid line to valid delivered
-- orders: orders, late ones, late share and mean delivery days.
-- uses: silver_order_items, silver_orders
WITH links AS (
    SELECT DISTINCT seller_id, order_id FROM silver_order_items
    WHERE is_valid AND seller_id IS NOT NULL
)
SELECT l.seller_id, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS BIGINT) AS late_count,
       ROUND(COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) / COUNT(*) * 100, 2) AS late_pct,
       AVG((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS avg_delivery_days
FROM links l JOIN silver_orders o ON o.order_id = l.order_id
WHERE o.is_valid AND o.order_status = 'delivered'
GROUP BY l.seller_id
