-- seller_ranking: sales per active seller; an item counts once per valid
-- version (active or closed) of its product; rank with gaps.
-- uses: silver_order_items, silver_products, silver_orders, silver_sellers
WITH joined AS (
    SELECT i.seller_id, i.price, i.freight_value
    FROM silver_order_items i
    JOIN silver_products p ON p.product_id = i.product_id AND p.is_valid
    JOIN silver_orders o ON o.order_id = i.order_id AND o.order_status <> 'canceled'
    JOIN silver_sellers s ON s.seller_id = i.seller_id AND s.is_active
    WHERE i.is_valid
), per_seller AS (
    SELECT seller_id, CAST(SUM(price) + SUM(freight_value) AS DECIMAL(38, 9)) AS total_sales
    FROM joined GROUP BY seller_id
)
SELECT seller_id, total_sales, CAST(RANK() OVER (ORDER BY total_sales DESC) AS BIGINT) AS sales_rank
FROM per_seller
