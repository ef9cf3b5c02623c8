-- state_month_sales: orders and sales per current customer state and purchase month.
-- uses: order_revenue, silver_orders, silver_customers
SELECT c.customer_state,
       CAST(date_trunc('month', o.order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(r.order_total) AS DECIMAL(38, 9)) AS total_sales
FROM order_revenue r
JOIN silver_orders o ON o.order_id = r.order_id
JOIN silver_customers c ON c.customer_id = o.customer_id AND c.is_active
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
