-- The first row of each account.
SELECT * EXCLUDE (file_pos) FROM raw_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_pos) = 1
