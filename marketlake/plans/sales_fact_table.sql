-- sales_fact_table: valid order lines with the order's latest state and the versions of
-- buyer, seller and product in force when the line first landed (else the earliest).
-- uses: silver_order_items, silver_orders, silver_customers, silver_sellers, silver_products
WITH lines AS (
    SELECT i.*, f.landed, o.order_id IS NOT NULL AS known, o.customer_id, o.order_status,
           o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date
    FROM silver_order_items i
    JOIN (SELECT order_id, order_item_id, MIN(landed_at) AS landed FROM src_order_items GROUP BY ALL) f USING (order_id, order_item_id)
    LEFT JOIN silver_orders o USING (order_id)
    WHERE i.is_valid
)
SELECT l.order_id, l.order_item_id, CAST(l.order_purchase_timestamp AS DATE) AS purchase_date, l.order_status,
       CASE WHEN l.known THEN COALESCE(l.order_delivered_customer_date > l.order_estimated_delivery_date, FALSE) END AS is_late,
       c.customer_unique_id, c.customer_state, l.seller_id, s.seller_state, l.product_id,
       p.product_category_name AS category, l.price, l.freight_value
FROM lines l
LEFT JOIN LATERAL (
    SELECT customer_unique_id, customer_state FROM silver_customers v WHERE v.customer_id = l.customer_id
    ORDER BY v.start_date <= l.landed DESC, CASE WHEN v.start_date <= l.landed THEN -epoch_us(v.start_date) ELSE epoch_us(v.start_date) END LIMIT 1
) c ON TRUE
LEFT JOIN LATERAL (
    SELECT seller_state FROM silver_sellers v WHERE v.seller_id = l.seller_id
    ORDER BY v.start_date <= l.landed DESC, CASE WHEN v.start_date <= l.landed THEN -epoch_us(v.start_date) ELSE epoch_us(v.start_date) END LIMIT 1
) s ON TRUE
LEFT JOIN LATERAL (
    SELECT product_category_name FROM silver_products v WHERE v.product_id = l.product_id
    ORDER BY v.start_date <= l.landed DESC, CASE WHEN v.start_date <= l.landed THEN -epoch_us(v.start_date) ELSE epoch_us(v.start_date) END LIMIT 1
) p ON TRUE
