-- city_sales: orders and sales per city and state of the active customer version, spellings merged.
-- uses: silver_order_items, silver_orders, order_revenue, silver_customers
WITH placed AS (
    SELECT c.customer_city, r.order_total, upper(trim(c.customer_state, E' \t\n\r')) AS state,
           strip_accents(lower(trim(regexp_replace(c.customer_city, '\s+', ' ', 'g')))) AS place
    FROM order_revenue r JOIN silver_orders o USING (order_id)
    JOIN silver_customers c ON c.customer_id = o.customer_id AND c.is_active
), spelled AS (SELECT place, state, customer_city, COUNT(*) AS n, SUM(order_total) AS sales FROM placed GROUP BY 1, 2, 3)
SELECT FIRST(customer_city ORDER BY n DESC, customer_city) AS city, state, COUNT(customer_city) AS spellings,
       CAST(SUM(n) AS BIGINT) AS order_count, COALESCE(SUM(sales), 0) AS total_sales
FROM spelled GROUP BY place, state
