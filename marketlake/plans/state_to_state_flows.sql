-- state_to_state_flows: lines and sales per (seller state, customer state) of the
-- active versions, for valid lines of orders that are not canceled.
-- uses: silver_order_items, silver_orders, silver_sellers, silver_customers
SELECT s.seller_state, c.customer_state, CAST(COUNT(*) AS BIGINT) AS item_count,
       CAST(SUM(i.price) + SUM(i.freight_value) AS DECIMAL(38, 9)) AS total_sales
FROM silver_order_items i
JOIN silver_orders o ON o.order_id = i.order_id AND o.order_status <> 'canceled'
JOIN silver_sellers s ON s.seller_id = i.seller_id AND s.is_active
JOIN silver_customers c ON c.customer_id = o.customer_id AND c.is_active
WHERE i.is_valid
GROUP BY s.seller_state, c.customer_state
