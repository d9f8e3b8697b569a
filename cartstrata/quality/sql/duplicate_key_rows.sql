-- All customer rows whose person repeats.
SELECT *, count(*) OVER person AS key_rows, file_pos = min(file_pos) OVER person AS is_first
FROM raw_customers
WINDOW person AS (PARTITION BY customer_unique_id)
QUALIFY key_rows > 1
