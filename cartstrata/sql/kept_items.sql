-- The first row of each natural key.
SELECT * FROM raw_order_items
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY file_pos) = 1
