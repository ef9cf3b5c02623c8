-- category_review_scores: valid reviews scored 1 to 5 per category of their order's
-- valid lines' current valid products; each review, order and category once.
-- uses: silver_reviews, silver_order_items, silver_products
WITH rel AS (
    SELECT DISTINCT r.review_id, r.order_id, p.product_category_name AS category, r.review_score
    FROM silver_reviews r
    JOIN silver_order_items i ON i.order_id = r.order_id AND i.is_valid
    JOIN silver_products p ON p.product_id = i.product_id AND p.is_valid AND p.is_active
    WHERE r.is_valid AND r.review_score BETWEEN 1 AND 5
)
SELECT category, CAST(COUNT(*) AS BIGINT) AS review_count,
       AVG(CAST(review_score AS DOUBLE)) AS avg_score,
       COUNT(*) FILTER (WHERE review_score <= 2) / COUNT(*) AS low_share
FROM rel GROUP BY category
