-- freight_share_by_category: valid lines per category of the current valid product,
-- price and freight totals and freight's share of their sum.
-- uses: silver_order_items, silver_products
WITH per AS (
    SELECT p.product_category_name AS category, COUNT(*) AS item_count,
           SUM(i.price) AS price_total, SUM(i.freight_value) AS freight_total
    FROM silver_order_items i
    JOIN silver_products p ON p.product_id = i.product_id AND p.is_valid AND p.is_active
    WHERE i.is_valid
    GROUP BY 1
)
SELECT category, CAST(item_count AS BIGINT) AS item_count,
       CAST(price_total AS DECIMAL(38, 9)) AS price_total,
       CAST(freight_total AS DECIMAL(38, 9)) AS freight_total,
       CASE WHEN price_total + freight_total = 0 THEN NULL
            ELSE CAST(freight_total AS DOUBLE) / CAST(price_total + freight_total AS DOUBLE) END AS freight_share
FROM per
