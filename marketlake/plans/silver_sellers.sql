-- silver_sellers: type 2 history from every src_sellers batch after dropping
-- exact repeats; only zip prefix, city and state are tracked.
WITH batches AS (
    SELECT DISTINCT * FROM src_sellers
), valid AS (
    SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, updated_at, landed_at,
           seller_id IS NOT NULL AND seller_zip_code_prefix IS NOT NULL
           AND seller_city IS NOT NULL AND seller_state IS NOT NULL AS is_valid
    FROM batches
), keyed AS (
    SELECT *,
           LAG(landed_at) OVER w IS NULL
           OR seller_zip_code_prefix IS DISTINCT FROM LAG(seller_zip_code_prefix) OVER w
           OR seller_city IS DISTINCT FROM LAG(seller_city) OVER w
           OR seller_state IS DISTINCT FROM LAG(seller_state) OVER w
           AS opens
    FROM valid
    WHERE seller_id IS NOT NULL
    WINDOW w AS (PARTITION BY seller_id ORDER BY landed_at)
), versions AS (
    SELECT * EXCLUDE (opens),
           LEAD(landed_at) OVER (PARTITION BY seller_id ORDER BY landed_at) AS end_date
    FROM keyed WHERE opens
)
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, updated_at, is_valid,
       landed_at AS start_date, end_date, end_date IS NULL AS is_active
FROM versions
UNION ALL
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, updated_at, is_valid,
       landed_at, NULL, TRUE
FROM valid WHERE seller_id IS NULL
