-- The distinct combinations of person, city and state.
SELECT DISTINCT customer_unique_id, customer_city, customer_state FROM raw_customers
