-- silver_replay_from_archive: customer and product histories after replaying every
-- batch twice: the first replay's versions, plus a second version for each NULL key row.
-- uses: silver_customers, silver_products
SELECT 'silver_customers' AS table_name, customer_id AS key_value, start_date, end_date, is_active
FROM silver_customers
UNION ALL
SELECT 'silver_customers', customer_id, start_date, end_date, is_active
FROM silver_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'silver_products', product_id, start_date, end_date, is_active FROM silver_products
UNION ALL
SELECT 'silver_products', product_id, start_date, end_date, is_active
FROM silver_products WHERE product_id IS NULL
