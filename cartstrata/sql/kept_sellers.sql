-- The first row of each natural key.
SELECT * FROM raw_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY file_pos) = 1
