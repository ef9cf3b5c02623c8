-- review_satisfaction: valid reviews of valid orders with a label per score.
-- uses: silver_reviews, silver_orders
SELECT r.order_id, o.customer_id, r.review_score,
       CASE r.review_score WHEN 1 THEN 'horrivel' WHEN 2 THEN 'ruim' WHEN 3 THEN 'moderado'
                           WHEN 4 THEN 'bom' ELSE 'otimo' END AS review_label
FROM silver_reviews r
JOIN silver_orders o ON o.order_id = r.order_id AND o.is_valid
WHERE r.is_valid
