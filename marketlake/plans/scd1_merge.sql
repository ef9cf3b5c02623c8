-- scd1_merge: the order-line batch landed at 2024-07-01 05:00 UTC upserted into the
-- lines stored from all earlier batches (type 1): changed keys take the batch row,
-- unchanged keys keep the stored row, new and NULL keys are inserted.
WITH money AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
           CASE WHEN isnan(price) THEN NULL ELSE CAST(price AS DECIMAL(27, 9)) END AS price,
           CASE WHEN isnan(freight_value) THEN NULL
                ELSE CAST(freight_value AS DECIMAL(27, 9)) END AS freight_value,
           updated_at, landed_at
    FROM src_order_items
    WHERE landed_at <= TIMESTAMPTZ '2024-07-01 05:00:00+00'
), valid AS (
    SELECT *,
           order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
           AND shipping_limit_date IS NOT NULL AND price IS NOT NULL
           AND freight_value IS NOT NULL AS is_valid
    FROM money
), earlier_keyed AS (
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
      AND landed_at < TIMESTAMPTZ '2024-07-01 05:00:00+00'
    WINDOW w AS (PARTITION BY order_id, order_item_id ORDER BY landed_at)
), stored AS (
    SELECT * EXCLUDE (landed_at, changes) FROM earlier_keyed WHERE changes
    QUALIFY landed_at = MAX(landed_at) OVER (PARTITION BY order_id, order_item_id)
    UNION ALL
    SELECT * EXCLUDE (landed_at) FROM valid
    WHERE (order_id IS NULL OR order_item_id IS NULL)
      AND landed_at < TIMESTAMPTZ '2024-07-01 05:00:00+00'
), batch AS (
    SELECT * EXCLUDE (landed_at) FROM valid WHERE landed_at = TIMESTAMPTZ '2024-07-01 05:00:00+00'
)
SELECT s.* FROM stored s
WHERE s.order_id IS NULL OR s.order_item_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM batch b WHERE b.order_id = s.order_id AND b.order_item_id = s.order_item_id)
UNION ALL
SELECT s.* FROM stored s
JOIN batch b ON b.order_id = s.order_id AND b.order_item_id = s.order_item_id
WHERE NOT (b.product_id IS DISTINCT FROM s.product_id
           OR b.seller_id IS DISTINCT FROM s.seller_id
           OR b.shipping_limit_date IS DISTINCT FROM s.shipping_limit_date
           OR b.price IS DISTINCT FROM s.price
           OR b.freight_value IS DISTINCT FROM s.freight_value)
UNION ALL
SELECT b.* FROM batch b
LEFT JOIN stored s ON s.order_id = b.order_id AND s.order_item_id = b.order_item_id
WHERE s.order_id IS NULL
   OR b.product_id IS DISTINCT FROM s.product_id
   OR b.seller_id IS DISTINCT FROM s.seller_id
   OR b.shipping_limit_date IS DISTINCT FROM s.shipping_limit_date
   OR b.price IS DISTINCT FROM s.price
   OR b.freight_value IS DISTINCT FROM s.freight_value
