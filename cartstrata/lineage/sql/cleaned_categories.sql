-- Each product category before and after cleaning.
-- uses: patterns
SELECT file_pos, product_category_name AS delivered,
       lower(regexp_replace(delivered, outer_space, '', 'g')) AS cleaned
FROM raw_products, patterns
