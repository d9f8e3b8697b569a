-- Each person's distinct locations.
SELECT customer_unique_id, customer_city, customer_state, count(*) OVER person AS location_count,
       min(file_pos) = min(min(file_pos)) OVER person AS is_mart_location
FROM raw_customers
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id, customer_city, customer_state
WINDOW person AS (PARTITION BY customer_unique_id)
