-- basket_size_distribution: orders and revenue per number of order lines.
-- uses: order_revenue
SELECT item_count, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(order_total) AS DECIMAL(38, 9)) AS total_sales
FROM order_revenue GROUP BY item_count
