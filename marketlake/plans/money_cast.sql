-- money_cast: landed order lines with price and freight as decimal(27,9), NaN as NULL.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       CASE WHEN isnan(price) THEN NULL ELSE CAST(price AS DECIMAL(27, 9)) END AS price,
       CASE WHEN isnan(freight_value) THEN NULL
            ELSE CAST(freight_value AS DECIMAL(27, 9)) END AS freight_value,
       updated_at, landed_at
FROM src_order_items
