-- data_quality_report: per silver table and required column, rows missing it,
-- invalid rows and all rows.
-- uses: silver_customers, silver_sellers, silver_orders, silver_geolocation, silver_payments, silver_reviews, silver_categories, silver_products, silver_order_items
WITH t AS (
    SELECT 'silver_customers' AS table_name, c.column_name, c.null_rows,
           (SELECT COUNT(*) FILTER (WHERE NOT is_valid) FROM silver_customers) AS invalid_rows,
           (SELECT COUNT(*) FROM silver_customers) AS total_rows
    FROM (SELECT UNNEST(['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state']) AS column_name,
                 UNNEST([COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(*) FILTER (WHERE customer_unique_id IS NULL),
                         COUNT(*) FILTER (WHERE customer_zip_code_prefix IS NULL), COUNT(*) FILTER (WHERE customer_city IS NULL),
                         COUNT(*) FILTER (WHERE customer_state IS NULL)]) AS null_rows
          FROM silver_customers) c
    UNION ALL
    SELECT 'silver_sellers', c.column_name, c.null_rows,
           (SELECT COUNT(*) FILTER (WHERE NOT is_valid) FROM silver_sellers), (SELECT COUNT(*) FROM silver_sellers)
    FROM (SELECT UNNEST(['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state']) AS column_name,
                 UNNEST([COUNT(*) FILTER (WHERE seller_id IS NULL), COUNT(*) FILTER (WHERE seller_zip_code_prefix IS NULL),
                         COUNT(*) FILTER (WHERE seller_city IS NULL), COUNT(*) FILTER (WHERE seller_state IS NULL)]) AS null_rows
          FROM silver_sellers) c
    UNION ALL
    SELECT 'silver_orders', c.column_name, c.null_rows,
           (SELECT COUNT(*) FILTER (WHERE NOT is_valid) FROM silver_orders), (SELECT COUNT(*) FROM silver_orders)
    FROM (SELECT UNNEST(['order_id', 'customer_id', 'order_purchase_timestamp']) AS column_name,
                 UNNEST([COUNT(*) FILTER (WHERE order_id IS NULL), COUNT(*) FILTER (WHERE customer_id IS NULL),
                         COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL)]) AS null_rows
          FROM silver_orders) c
    UNION ALL
    SELECT 'silver_geolocation', c.column_name, c.null_rows,
           (SELECT COUNT(*) FILTER (WHERE NOT is_valid) FROM silver_geolocation), (SELECT COUNT(*) FROM silver_geolocation)
    FROM (SELECT UNNEST(['geolocation_zip_code_prefix', 'geolocation_lat', 'geolocation_lng', 'geolocation_city', 'geolocation_state']) AS column_name,
                 UNNEST([COUNT(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL), COUNT(*) FILTER (WHERE geolocation_lat IS NULL),
                         COUNT(*) FILTER (WHERE geolocation_lng IS NULL), COUNT(*) FILTER (WHERE geolocation_city IS NULL),
                         COUNT(*) FILTER (WHERE geolocation_state IS NULL)]) AS null_rows
          FROM silver_geolocation) c
    UNION ALL
    SELECT 'silver_payments', c.column_name, c.null_rows,
           (SELECT COUNT(*) FILTER (WHERE NOT is_valid) FROM silver_payments), (SELECT COUNT(*) FROM silver_payments)
    FROM (SELECT UNNEST(['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value', 'updated_at']) AS column_name,
                 UNNEST([COUNT(*) FILTER (WHERE order_id IS NULL), COUNT(*) FILTER (WHERE payment_sequential IS NULL),
                         COUNT(*) FILTER (WHERE payment_type IS NULL), COUNT(*) FILTER (WHERE payment_installments IS NULL),
                         COUNT(*) FILTER (WHERE payment_value IS NULL), COUNT(*) FILTER (WHERE updated_at IS NULL)]) AS null_rows
          FROM silver_payments) c
    UNION ALL
    SELECT 'silver_reviews', c.column_name, c.null_rows,
           (SELECT COUNT(*) FILTER (WHERE NOT is_valid) FROM silver_reviews), (SELECT COUNT(*) FROM silver_reviews)
    FROM (SELECT UNNEST(['review_id', 'order_id', 'review_score']) AS column_name,
                 UNNEST([COUNT(*) FILTER (WHERE review_id IS NULL), COUNT(*) FILTER (WHERE order_id IS NULL),
                         COUNT(*) FILTER (WHERE review_score IS NULL)]) AS null_rows
          FROM silver_reviews) c
    UNION ALL
    SELECT 'silver_categories', c.column_name, c.null_rows,
           (SELECT COUNT(*) FILTER (WHERE NOT is_valid) FROM silver_categories), (SELECT COUNT(*) FROM silver_categories)
    FROM (SELECT UNNEST(['product_category_name', 'product_category_name_english']) AS column_name,
                 UNNEST([COUNT(*) FILTER (WHERE product_category_name IS NULL),
                         COUNT(*) FILTER (WHERE product_category_name_english IS NULL)]) AS null_rows
          FROM silver_categories) c
    UNION ALL
    SELECT 'silver_products', c.column_name, c.null_rows,
           (SELECT COUNT(*) FILTER (WHERE NOT is_valid) FROM silver_products), (SELECT COUNT(*) FROM silver_products)
    FROM (SELECT UNNEST(['product_id', 'product_category_name']) AS column_name,
                 UNNEST([COUNT(*) FILTER (WHERE product_id IS NULL),
                         COUNT(*) FILTER (WHERE product_category_name IS NULL)]) AS null_rows
          FROM silver_products) c
    UNION ALL
    SELECT 'silver_order_items', c.column_name, c.null_rows,
           (SELECT COUNT(*) FILTER (WHERE NOT is_valid) FROM silver_order_items), (SELECT COUNT(*) FROM silver_order_items)
    FROM (SELECT UNNEST(['order_id', 'order_item_id', 'product_id', 'shipping_limit_date', 'price', 'freight_value']) AS column_name,
                 UNNEST([COUNT(*) FILTER (WHERE order_id IS NULL), COUNT(*) FILTER (WHERE order_item_id IS NULL),
                         COUNT(*) FILTER (WHERE product_id IS NULL), COUNT(*) FILTER (WHERE shipping_limit_date IS NULL),
                         COUNT(*) FILTER (WHERE price IS NULL), COUNT(*) FILTER (WHERE freight_value IS NULL)]) AS null_rows
          FROM silver_order_items) c
)
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows,
       CAST(invalid_rows AS BIGINT) AS invalid_rows, CAST(total_rows AS BIGINT) AS total_rows
FROM t
