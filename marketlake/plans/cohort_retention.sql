-- cohort_retention: persons of each first-purchase month buying again k months later.
-- uses: buyer_orders
WITH months AS (
    SELECT DISTINCT customer_unique_id,
           CAST(date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month
    FROM buyer_orders WHERE order_purchase_timestamp IS NOT NULL
), cohorts AS (
    SELECT customer_unique_id, MIN(month) AS cohort_month FROM months GROUP BY 1
), per AS (
    SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
           CAST(COUNT(*) AS BIGINT) AS persons
    FROM months m JOIN cohorts c USING (customer_unique_id)
    GROUP BY 1, 2
)
SELECT cohort_month, month_offset, persons,
       persons / MAX(persons) FILTER (WHERE month_offset = 0) OVER (PARTITION BY cohort_month) AS retention
FROM per
