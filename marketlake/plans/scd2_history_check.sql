-- scd2_history_check: keys of the three history tables with other than one active
-- version, gaps between consecutive versions, or active flags contradicting end dates.
-- uses: silver_customers, silver_sellers, silver_products
WITH h AS (
    SELECT 'silver_customers' AS table_name, customer_id AS key_value, start_date, end_date, is_active
    FROM silver_customers WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'silver_sellers', seller_id, start_date, end_date, is_active
    FROM silver_sellers WHERE seller_id IS NOT NULL
    UNION ALL
    SELECT 'silver_products', product_id, start_date, end_date, is_active
    FROM silver_products WHERE product_id IS NOT NULL
), marked AS (
    SELECT *,
           ROW_NUMBER() OVER w > 1
           AND LAG(end_date) OVER w IS DISTINCT FROM start_date AS gap,
           (NOT is_active AND end_date IS NULL) OR (is_active AND end_date IS NOT NULL) AS open_closed
    FROM h
    WINDOW w AS (PARTITION BY table_name, key_value ORDER BY start_date, end_date)
), per_key AS (
    SELECT table_name, key_value,
           CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active_versions,
           CAST(COUNT(*) FILTER (WHERE gap) AS BIGINT) AS gaps,
           CAST(COUNT(*) FILTER (WHERE open_closed) AS BIGINT) AS open_closed
    FROM marked GROUP BY table_name, key_value
)
SELECT * FROM per_key WHERE active_versions <> 1 OR gaps > 0 OR open_closed > 0
