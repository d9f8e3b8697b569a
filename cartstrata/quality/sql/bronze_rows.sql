-- Every row of every export: its natural key and its values.
SELECT 'raw_orders' AS table_name, file_pos, [order_id] AS key,
       list_value(*COLUMNS(* EXCLUDE (file_pos))) AS cells
FROM raw_orders
UNION ALL
SELECT 'raw_customers' AS table_name, file_pos, [customer_unique_id] AS key,
       list_value(*COLUMNS(* EXCLUDE (file_pos))) AS cells
FROM raw_customers
UNION ALL
SELECT 'raw_order_items' AS table_name, file_pos, [order_id, order_item_id] AS key,
       list_value(*COLUMNS(* EXCLUDE (file_pos))) AS cells
FROM raw_order_items
UNION ALL
SELECT 'raw_products' AS table_name, file_pos, [product_id] AS key,
       list_value(*COLUMNS(* EXCLUDE (file_pos))) AS cells
FROM raw_products
UNION ALL
SELECT 'raw_payments' AS table_name, file_pos, [order_id, payment_sequential] AS key,
       list_value(*COLUMNS(* EXCLUDE (file_pos))) AS cells
FROM raw_payments
UNION ALL
SELECT 'raw_reviews' AS table_name, file_pos, [review_id] AS key,
       list_value(*COLUMNS(* EXCLUDE (file_pos))) AS cells
FROM raw_reviews
UNION ALL
SELECT 'raw_sellers' AS table_name, file_pos, [seller_id] AS key,
       list_value(*COLUMNS(* EXCLUDE (file_pos))) AS cells
FROM raw_sellers
UNION ALL
SELECT 'raw_geolocation' AS table_name, file_pos, [geolocation_zip_code_prefix] AS key,
       list_value(*COLUMNS(* EXCLUDE (file_pos))) AS cells
FROM raw_geolocation
UNION ALL
SELECT 'raw_translation' AS table_name, file_pos, [product_category_name] AS key,
       list_value(*COLUMNS(* EXCLUDE (file_pos))) AS cells
FROM raw_translation
