-- delivery_by_state: valid delivered orders under every valid customer version.
-- uses: silver_orders, silver_customers, order_revenue
SELECT c.customer_state,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date
                     THEN 1 ELSE 0 END) AS BIGINT) AS late_count,
       ROUND(SUM(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date
                      THEN 1 ELSE 0 END) / COUNT(*) * 100, 2) AS late_pct,
       CAST(SUM(r.order_total) AS DECIMAL(38, 9)) AS total_sales
FROM silver_orders o
JOIN silver_customers c ON c.customer_id = o.customer_id AND c.is_valid
JOIN order_revenue r ON r.order_id = o.order_id
WHERE o.is_valid AND o.order_status = 'delivered'
GROUP BY c.customer_state
