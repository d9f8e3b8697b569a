-- The account and location that the mart uses for each person.
-- uses: kept_customers
SELECT customer_unique_id, customer_id, customer_state AS estado_cliente,
       customer_city AS cidade_cliente
FROM kept_customers
WHERE customer_unique_id IS NOT NULL
