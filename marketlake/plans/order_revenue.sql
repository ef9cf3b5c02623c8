-- order_revenue: per valid, non-canceled order, its lines (valid or not) counted and summed.
-- uses: silver_order_items, silver_orders
SELECT i.order_id,
       CAST(COUNT(*) AS BIGINT) AS item_count,
       CAST(SUM(i.price) AS DECIMAL(38, 9)) AS price_total,
       CAST(SUM(i.freight_value) AS DECIMAL(38, 9)) AS freight_total,
       CAST(SUM(i.price) + SUM(i.freight_value) AS DECIMAL(38, 9)) AS order_total
FROM silver_order_items i
JOIN silver_orders o ON o.order_id = i.order_id AND o.is_valid AND o.order_status <> 'canceled'
GROUP BY i.order_id
