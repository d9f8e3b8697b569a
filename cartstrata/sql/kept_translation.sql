-- The first row of each natural key.
SELECT * FROM raw_translation
QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY file_pos) = 1
