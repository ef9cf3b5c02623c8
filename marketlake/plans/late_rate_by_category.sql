-- late_rate_by_category: valid delivered orders per category of their valid lines'
-- current valid products, with late ones and the late share.
-- uses: silver_orders, silver_order_items, silver_products
WITH pairs AS (
    SELECT DISTINCT i.order_id, p.product_category_name AS category
    FROM silver_order_items i
    JOIN silver_products p ON p.product_id = i.product_id AND p.is_valid AND p.is_active
    WHERE i.is_valid
)
SELECT x.category, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS BIGINT) AS late_count,
       ROUND(COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) / COUNT(*) * 100, 2) AS late_pct
FROM pairs x JOIN silver_orders o ON o.order_id = x.order_id
WHERE o.is_valid AND o.order_status = 'delivered'
GROUP BY x.category
