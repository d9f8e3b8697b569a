-- One row per product with a cleaned category.
-- uses: kept_products, patterns
SELECT kept_products.* EXCLUDE (file_pos) REPLACE (
    lower(regexp_replace(product_category_name, outer_space, '', 'g')) AS product_category_name
)
FROM kept_products, patterns
