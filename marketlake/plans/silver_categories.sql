-- silver_categories: the latest full extract, every row kept, validity-flagged.
SELECT *,
       product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL AS is_valid
FROM src_categories
