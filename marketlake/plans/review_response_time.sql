-- review_response_time: valid reviews per score, answered ones, mean hours to answer.
-- uses: silver_reviews
SELECT review_score, CAST(COUNT(*) AS BIGINT) AS review_count,
       CAST(COUNT(*) FILTER (WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL) AS BIGINT) AS answered,
       AVG((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0)
           FILTER (WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL) AS avg_hours
FROM silver_reviews WHERE is_valid
GROUP BY review_score
