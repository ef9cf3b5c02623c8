-- review_text_profile: per review score, valid reviews with a title, with a message,
-- with a blank (whitespace-only) message and with a message over 1000 characters,
-- and the mean length of non-blank messages.
-- uses: silver_reviews
SELECT review_score, CAST(COUNT(*) AS BIGINT) AS review_count,
       CAST(COUNT(*) FILTER (WHERE review_comment_title IS NOT NULL
            AND regexp_replace(review_comment_title, '\s', '', 'g') <> '') AS BIGINT) AS with_title,
       CAST(COUNT(*) FILTER (WHERE review_comment_message IS NOT NULL
            AND regexp_replace(review_comment_message, '\s', '', 'g') <> '') AS BIGINT) AS with_message,
       CAST(COUNT(*) FILTER (WHERE review_comment_message IS NOT NULL
            AND regexp_replace(review_comment_message, '\s', '', 'g') = '') AS BIGINT) AS blank_message,
       CAST(COUNT(*) FILTER (WHERE regexp_replace(review_comment_message, '\s', '', 'g') <> ''
            AND length(review_comment_message) > 1000) AS BIGINT) AS long_message,
       AVG(length(review_comment_message)) FILTER (WHERE regexp_replace(review_comment_message, '\s', '', 'g') <> '') AS avg_message_chars
FROM silver_reviews WHERE is_valid
GROUP BY review_score
