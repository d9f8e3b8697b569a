-- The first row of each natural key.
SELECT * FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY file_pos) = 1
