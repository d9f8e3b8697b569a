-- Repeated persons, ranked by their number of rows.
SELECT customer_unique_id, count(*) AS key_rows, count(DISTINCT customer_id) AS accounts,
       row_number() OVER (ORDER BY count(*) DESC, customer_unique_id) AS frequency_rank
FROM raw_customers
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
HAVING key_rows > 1
