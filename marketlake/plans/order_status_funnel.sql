-- order_status_funnel: orders per UTC purchase month and status.
-- uses: silver_orders
SELECT CAST(date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month,
       order_status, CAST(COUNT(*) AS BIGINT) AS order_count
FROM silver_orders WHERE order_id IS NOT NULL
GROUP BY 1, 2
