-- monthly_performance: per-order sales summed per purchase year and month, with
-- the previous row's total and the same month's total in the previous year present.
-- uses: silver_order_items, silver_orders
WITH per_order AS (
    SELECT order_id, SUM(price) + SUM(freight_value) AS sales
    FROM silver_order_items GROUP BY order_id
), monthly AS (
    SELECT CAST(EXTRACT(YEAR FROM o.order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS sales_year,
           CAST(EXTRACT(MONTH FROM o.order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS sales_month,
           CAST(SUM(s.sales) AS DECIMAL(38, 9)) AS total_sales
    FROM per_order s JOIN silver_orders o ON o.order_id = s.order_id
    GROUP BY 1, 2
)
SELECT total_sales, sales_year, sales_month,
       LAG(total_sales) OVER (ORDER BY sales_year NULLS FIRST, sales_month NULLS FIRST) AS prev_month_sales,
       LAG(total_sales) OVER (PARTITION BY sales_month ORDER BY sales_year NULLS FIRST) AS prev_year_sales
FROM monthly
