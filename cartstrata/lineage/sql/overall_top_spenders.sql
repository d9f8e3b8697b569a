-- The ten highest spenders of all.
-- uses: exact_mart
SELECT customer_unique_id, total_gasto::DOUBLE AS total_gasto, categoria_mais_comprada
FROM exact_mart
ORDER BY exact_mart.total_gasto DESC, customer_unique_id
LIMIT 10
