-- silver_customers: type 2 history from every src_customers batch, in landed_at
-- order, after dropping exact repeats. A row opens a version when a tracked
-- column (updated_at included) differs from the key's previous row; a version
-- ends where the next one starts. NULL ids open their own active versions.
WITH batches AS (
    SELECT DISTINCT * FROM src_customers
), valid AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
           customer_state, updated_at, landed_at,
           customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
           AND customer_zip_code_prefix IS NOT NULL AND customer_city IS NOT NULL
           AND customer_state IS NOT NULL AS is_valid
    FROM batches
), keyed AS (
    SELECT *,
           LAG(landed_at) OVER w IS NULL
           OR customer_unique_id IS DISTINCT FROM LAG(customer_unique_id) OVER w
           OR customer_zip_code_prefix IS DISTINCT FROM LAG(customer_zip_code_prefix) OVER w
           OR customer_city IS DISTINCT FROM LAG(customer_city) OVER w
           OR customer_state IS DISTINCT FROM LAG(customer_state) OVER w
           OR updated_at IS DISTINCT FROM LAG(updated_at) OVER w
           AS opens
    FROM valid
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)
), versions AS (
    SELECT * EXCLUDE (opens),
           LEAD(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS end_date
    FROM keyed WHERE opens
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       updated_at, is_valid, landed_at AS start_date, end_date, end_date IS NULL AS is_active
FROM versions
UNION ALL
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       updated_at, is_valid, landed_at, NULL, TRUE
FROM valid WHERE customer_id IS NULL
