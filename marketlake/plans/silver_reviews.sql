-- silver_reviews: type 1 upserts of every src_reviews batch by (review_id, order_id).
WITH valid AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           review_creation_date, review_answer_timestamp, updated_at, landed_at,
           review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL AS is_valid
    FROM src_reviews
), keyed AS (
    SELECT *,
           LAG(landed_at) OVER w IS NULL
           OR review_score IS DISTINCT FROM LAG(review_score) OVER w
           OR review_comment_title IS DISTINCT FROM LAG(review_comment_title) OVER w
           OR review_comment_message IS DISTINCT FROM LAG(review_comment_message) OVER w
           OR review_creation_date IS DISTINCT FROM LAG(review_creation_date) OVER w
           OR review_answer_timestamp IS DISTINCT FROM LAG(review_answer_timestamp) OVER w
           AS changes
    FROM valid
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
    WINDOW w AS (PARTITION BY review_id, order_id ORDER BY landed_at)
)
SELECT * EXCLUDE (landed_at, changes) FROM keyed
WHERE changes
QUALIFY landed_at = MAX(landed_at) OVER (PARTITION BY review_id, order_id)
UNION ALL
SELECT * EXCLUDE (landed_at) FROM valid WHERE review_id IS NULL OR order_id IS NULL
