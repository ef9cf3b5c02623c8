-- seller_scorecard: per active seller, sales of its valid lines in orders not
-- canceled, its linked valid orders, their canceled and late shares, and the mean
-- score of valid reviews scored 1 to 5 of those orders.
-- uses: silver_order_items, silver_orders, silver_reviews, silver_sellers
WITH links AS (
    SELECT seller_id, order_id, SUM(price) AS p, SUM(freight_value) AS f
    FROM silver_order_items WHERE is_valid AND seller_id IS NOT NULL
    GROUP BY seller_id, order_id
), orders AS (
    SELECT order_id, COALESCE(order_status <> 'canceled', FALSE) AS sold,
           COALESCE(order_status = 'canceled', FALSE) AS canceled,
           COALESCE(order_status = 'delivered', FALSE) AS delivered,
           COALESCE(order_delivered_customer_date > order_estimated_delivery_date, FALSE) AS late
    FROM silver_orders WHERE is_valid
), scores AS (
    SELECT order_id, SUM(review_score) AS s, COUNT(*) AS n
    FROM silver_reviews WHERE is_valid AND review_score BETWEEN 1 AND 5 GROUP BY order_id
), per_seller AS (
    SELECT l.seller_id,
           CAST(SUM(CASE WHEN o.sold THEN l.p END) + SUM(CASE WHEN o.sold THEN l.f END) AS DECIMAL(38, 9)) AS total_sales,
           COUNT(*) AS order_count,
           COUNT(*) FILTER (WHERE o.canceled) AS canceled_count,
           COUNT(*) FILTER (WHERE o.delivered) AS delivered_count,
           COUNT(*) FILTER (WHERE o.delivered AND o.late) AS late_count,
           SUM(r.s) / SUM(r.n) AS avg_review_score
    FROM links l JOIN orders o USING (order_id) LEFT JOIN scores r USING (order_id)
    GROUP BY l.seller_id
)
SELECT s.seller_id, s.seller_state, p.total_sales, CAST(COALESCE(p.order_count, 0) AS BIGINT) AS order_count,
       ROUND(p.canceled_count / p.order_count * 100, 2) AS canceled_pct,
       CAST(COALESCE(p.delivered_count, 0) AS BIGINT) AS delivered_count,
       CASE WHEN p.delivered_count > 0 THEN ROUND(p.late_count / p.delivered_count * 100, 2) END AS late_pct,
       CAST(p.avg_review_score AS DOUBLE) AS avg_review_score
FROM silver_sellers s LEFT JOIN per_seller p USING (seller_id)
WHERE s.is_active AND s.seller_id IS NOT NULL
