-- nearest_seller_sourcing: per valid order line, its distance and the nearest seller of its product.
-- uses: silver_order_items, silver_orders, silver_customers, silver_sellers, zip_centroids, order_delivery_distance
WITH sellers AS (
    SELECT s.seller_id, z.lat, z.lng FROM silver_sellers s JOIN zip_centroids z ON z.zip_code_prefix = s.seller_zip_code_prefix WHERE s.is_active
), offers AS (
    SELECT DISTINCT i.product_id, s.* FROM silver_order_items i JOIN sellers s USING (seller_id) WHERE i.is_valid
), lines AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, z.lat, z.lng
    FROM silver_order_items i JOIN silver_orders o USING (order_id)
    LEFT JOIN silver_customers c ON c.customer_id = o.customer_id AND c.is_active
    LEFT JOIN zip_centroids z ON z.zip_code_prefix = c.customer_zip_code_prefix
    WHERE i.is_valid
), reached AS (
    SELECT l.order_id, l.order_item_id, o.seller_id, 2 * 6371 * asin(sqrt(least(1.0,
        pow(sin(radians(l.lat - o.lat) / 2), 2) + cos(radians(o.lat)) * cos(radians(l.lat)) * pow(sin(radians(l.lng - o.lng) / 2), 2)))) AS km
    FROM lines l JOIN offers o USING (product_id) WHERE l.lat IS NOT NULL
), nearest AS (
    SELECT order_id, order_item_id, FIRST(seller_id ORDER BY km, seller_id) AS nearest_seller_id, MIN(km) AS nearest_km FROM reached GROUP BY 1, 2
)
SELECT l.order_id, l.order_item_id, l.seller_id, d.distance_km, n.nearest_seller_id, n.nearest_km
FROM lines l JOIN order_delivery_distance d USING (order_id, order_item_id) LEFT JOIN nearest n USING (order_id, order_item_id)
