-- The first row of each natural key.
SELECT * FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_pos) = 1
