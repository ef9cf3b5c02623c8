-- category_ranking: sales per category of the valid, active product version;
-- valid items of orders whose status is not 'canceled'; rank with gaps.
-- uses: silver_order_items, silver_products, silver_orders
WITH joined AS (
    SELECT p.product_category_name AS category, i.price, i.freight_value
    FROM silver_order_items i
    JOIN silver_products p ON p.product_id = i.product_id AND p.is_valid AND p.is_active
    JOIN silver_orders o ON o.order_id = i.order_id AND o.order_status <> 'canceled'
    WHERE i.is_valid
), per_category AS (
    SELECT category, CAST(SUM(price) + SUM(freight_value) AS DECIMAL(38, 9)) AS total_sales
    FROM joined GROUP BY category
)
SELECT category, total_sales, CAST(RANK() OVER (ORDER BY total_sales DESC) AS BIGINT) AS sales_rank
FROM per_category
