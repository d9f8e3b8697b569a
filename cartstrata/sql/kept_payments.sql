-- The first row of each natural key.
SELECT * FROM raw_payments
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY file_pos) = 1
