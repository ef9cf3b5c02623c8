-- payment_cancellation: distinct paid orders and distinct canceled orders per payment type.
-- uses: silver_payments, silver_orders
WITH paid AS (
    SELECT p.payment_type, p.order_id,
           CASE WHEN o.order_id IS NOT NULL THEN p.order_id END AS canceled_id
    FROM silver_payments p
    LEFT JOIN silver_orders o
      ON o.order_id = p.order_id AND o.is_valid AND o.order_status = 'canceled'
    WHERE p.is_valid
)
SELECT payment_type,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(COALESCE(COUNT(DISTINCT canceled_id), 0) AS BIGINT) AS canceled_count,
       ROUND(COALESCE(COUNT(DISTINCT canceled_id), 0) / COUNT(DISTINCT order_id) * 100, 2) AS cancel_pct
FROM paid GROUP BY payment_type
