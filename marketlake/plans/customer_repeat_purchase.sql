-- customer_repeat_purchase: how many persons placed exactly n orders.
-- uses: buyer_orders
SELECT orders, CAST(COUNT(*) AS BIGINT) AS persons
FROM (SELECT customer_unique_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
      FROM buyer_orders GROUP BY customer_unique_id)
GROUP BY orders
