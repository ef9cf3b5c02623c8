-- complaint_words: per category and word, reviews with it, poor ones among them, and their share over the usual.
-- uses: silver_reviews, silver_order_items, silver_products
WITH rel AS (
    SELECT DISTINCT r.review_id, r.order_id, p.product_category_name AS category, r.review_score <= 2 AS poor,
           concat_ws(E'\n', r.review_comment_title, r.review_comment_message) AS text
    FROM silver_reviews r
    JOIN silver_order_items i ON i.order_id = r.order_id AND i.is_valid
    JOIN silver_products p ON p.product_id = i.product_id AND p.is_valid AND p.is_active
    WHERE r.is_valid AND r.review_score BETWEEN 1 AND 5
), usual AS (SELECT category, AVG(CAST(poor AS INTEGER)) AS share FROM rel GROUP BY 1),
words AS (
    SELECT category, poor, unnest(list_distinct(regexp_extract_all(strip_accents(lower(text)), '[\p{L}\p{M}]+'))) AS word FROM rel
)
SELECT category, word, COUNT(*) AS review_count, COUNT(*) FILTER (WHERE poor) AS poor_count,
       (COUNT(*) FILTER (WHERE poor) / COUNT(*)) / NULLIF(ANY_VALUE(share), 0) AS lift
FROM words JOIN usual USING (category) GROUP BY 1, 2
