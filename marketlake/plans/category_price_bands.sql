-- category_price_bands: lines of the category ranking in bands cut at the category's price quartiles.
-- uses: silver_order_items, silver_products, silver_orders
WITH lines AS (
    SELECT p.product_category_name AS category, i.price, i.freight_value
    FROM silver_order_items i
    JOIN silver_products p ON p.product_id = i.product_id AND p.is_valid AND p.is_active
    JOIN silver_orders o ON o.order_id = i.order_id AND o.order_status <> 'canceled'
    WHERE i.is_valid
), cuts AS (SELECT category, quantile_disc(price, [0.25, 0.5, 0.75]) AS cut FROM lines GROUP BY 1),
banded AS (
    SELECT l.*, 1 + len(list_filter(c.cut, lambda x: x < l.price)) AS band FROM lines l JOIN cuts c USING (category)
), sums AS (
    SELECT category, band, MIN(price) AS min_price, MAX(price) AS max_price, COUNT(*) AS line_count,
           CAST(SUM(price) + SUM(freight_value) AS DECIMAL(38, 9)) AS total_sales
    FROM banded GROUP BY 1, 2
)
SELECT *, CAST(total_sales AS DOUBLE) / NULLIF(CAST(SUM(total_sales) OVER (PARTITION BY category) AS DOUBLE), 0) AS sales_share
FROM sums
