-- daily_sales_trend: revenue per UTC purchase day over every day of the span,
-- with the mean over the day and up to six days before it.
-- uses: order_revenue, silver_orders
WITH per_day AS (
    SELECT CAST(o.order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, SUM(r.order_total) AS total
    FROM order_revenue r JOIN silver_orders o ON o.order_id = r.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL
    GROUP BY 1
), days AS (
    SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM per_day
), filled AS (
    SELECT d.day, CAST(COALESCE(p.total, 0) AS DECIMAL(38, 9)) AS total_sales
    FROM days d LEFT JOIN per_day p ON p.day = d.day
)
SELECT day, total_sales,
       AVG(CAST(total_sales AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
