-- customers_as_of: customer versions in force at 2024-03-31 23:59:59 UTC.
-- uses: silver_customers
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
       customer_state, is_valid
FROM silver_customers
WHERE start_date <= TIMESTAMPTZ '2024-03-31 23:59:59+00'
  AND (end_date IS NULL OR end_date > TIMESTAMPTZ '2024-03-31 23:59:59+00')
