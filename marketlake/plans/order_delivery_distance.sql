-- order_delivery_distance: haversine distance (radius 6371 km) between the seller's
-- and the customer's zip centroids for every valid order line.
-- uses: silver_order_items, silver_orders, silver_customers, silver_sellers, zip_centroids
SELECT i.order_id, i.order_item_id,
       CASE WHEN cz.lat IS NOT NULL AND sz.lat IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1.0,
           pow(sin(radians(cz.lat - sz.lat) / 2), 2)
           + cos(radians(sz.lat)) * cos(radians(cz.lat)) * pow(sin(radians(cz.lng - sz.lng) / 2), 2)))) END AS distance_km,
       i.freight_value
FROM silver_order_items i
JOIN silver_orders o ON o.order_id = i.order_id
LEFT JOIN silver_customers c ON c.customer_id = o.customer_id AND c.is_active
LEFT JOIN zip_centroids cz ON cz.zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN silver_sellers s ON s.seller_id = i.seller_id AND s.is_active
LEFT JOIN zip_centroids sz ON sz.zip_code_prefix = s.seller_zip_code_prefix
WHERE i.is_valid
