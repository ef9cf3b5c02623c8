-- customer_state_at_purchase: each valid order with the state of the customer
-- version in force when the order first landed.
-- uses: silver_orders, silver_customers
WITH first AS (
    SELECT order_id, MIN(landed_at) AS first_landed_at FROM src_orders
    WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.customer_id, f.first_landed_at, c.customer_state
FROM silver_orders o
LEFT JOIN first f ON f.order_id = o.order_id
LEFT JOIN silver_customers c
  ON c.customer_id = o.customer_id AND c.start_date <= f.first_landed_at
 AND (c.end_date IS NULL OR c.end_date > f.first_landed_at)
WHERE o.is_valid
