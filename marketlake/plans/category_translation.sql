-- category_translation: active products with the smallest English name of an
-- exactly matching valid category.
-- uses: silver_products, silver_categories
SELECT p.product_id, p.product_category_name AS category,
       (SELECT MIN(c.product_category_name_english) FROM silver_categories c
        WHERE c.is_valid AND c.product_category_name = p.product_category_name) AS category_english
FROM silver_products p
WHERE p.is_active AND p.product_id IS NOT NULL
