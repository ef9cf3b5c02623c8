-- scd2_merge: the product batch landed at 2024-07-01 05:00 UTC merged (type 2) into
-- the product history stored from all earlier batches: a changed active version is
-- closed at the batch time and a new one opens; new and NULL keys open versions.
WITH valid AS (
    SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
           product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
           product_width_cm, updated_at, landed_at,
           product_id IS NOT NULL AND product_category_name IS NOT NULL AS is_valid
    FROM src_products
    WHERE landed_at <= TIMESTAMPTZ '2024-07-01 05:00:00+00'
), keyed AS (
    SELECT *,
           LAG(landed_at) OVER w IS NULL
           OR product_category_name IS DISTINCT FROM LAG(product_category_name) OVER w
           OR product_name_lenght IS DISTINCT FROM LAG(product_name_lenght) OVER w
           OR product_description_lenght IS DISTINCT FROM LAG(product_description_lenght) OVER w
           OR product_photos_qty IS DISTINCT FROM LAG(product_photos_qty) OVER w
           OR product_weight_g IS DISTINCT FROM LAG(product_weight_g) OVER w
           OR product_length_cm IS DISTINCT FROM LAG(product_length_cm) OVER w
           OR product_height_cm IS DISTINCT FROM LAG(product_height_cm) OVER w
           OR product_width_cm IS DISTINCT FROM LAG(product_width_cm) OVER w
           AS opens
    FROM valid
    WHERE product_id IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY landed_at)
), versions AS (
    SELECT * EXCLUDE (opens),
           LEAD(landed_at) OVER (PARTITION BY product_id ORDER BY landed_at) AS end_date
    FROM keyed WHERE opens
)
SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm, updated_at, is_valid, landed_at AS start_date, end_date,
       end_date IS NULL AS is_active
FROM versions
UNION ALL
SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm, updated_at, is_valid, landed_at, NULL, TRUE
FROM valid WHERE product_id IS NULL
