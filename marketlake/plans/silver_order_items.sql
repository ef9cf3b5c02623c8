-- silver_order_items: type 1 upserts of every src_order_items batch, money exact.
WITH money AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
           CASE WHEN isnan(price) THEN NULL ELSE CAST(price AS DECIMAL(27, 9)) END AS price,
           CASE WHEN isnan(freight_value) THEN NULL
                ELSE CAST(freight_value AS DECIMAL(27, 9)) END AS freight_value,
           updated_at, landed_at
    FROM src_order_items
), valid AS (
    SELECT *,
           order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
           AND shipping_limit_date IS NOT NULL AND price IS NOT NULL
           AND freight_value IS NOT NULL AS is_valid
    FROM money
), keyed AS (
    SELECT *,
           LAG(landed_at) OVER w IS NULL
           OR product_id IS DISTINCT FROM LAG(product_id) OVER w
           OR seller_id IS DISTINCT FROM LAG(seller_id) OVER w
           OR shipping_limit_date IS DISTINCT FROM LAG(shipping_limit_date) OVER w
           OR price IS DISTINCT FROM LAG(price) OVER w
           OR freight_value IS DISTINCT FROM LAG(freight_value) OVER w
           AS changes
    FROM valid
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_id, order_item_id ORDER BY landed_at)
)
SELECT * EXCLUDE (landed_at, changes) FROM keyed
WHERE changes
QUALIFY landed_at = MAX(landed_at) OVER (PARTITION BY order_id, order_item_id)
UNION ALL
SELECT * EXCLUDE (landed_at) FROM valid WHERE order_id IS NULL OR order_item_id IS NULL
