-- The first row of each natural key.
SELECT * FROM raw_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_pos) = 1
