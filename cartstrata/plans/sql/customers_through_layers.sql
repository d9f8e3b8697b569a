-- The customers of each state in bronze, silver and gold.
-- uses: kept_customers, exact_mart
SELECT raw_customers.customer_state, count(*) AS bronze_rows,
       count(kept_customers.file_pos) AS silver_rows, count(total_pedidos) AS gold_rows,
       coalesce(sum(total_gasto), 0)::DOUBLE AS total_gasto
FROM raw_customers
LEFT JOIN kept_customers ON kept_customers.file_pos = raw_customers.file_pos
LEFT JOIN exact_mart ON exact_mart.customer_unique_id = kept_customers.customer_unique_id
GROUP BY ALL
