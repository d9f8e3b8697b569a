-- The ten highest spenders of the state SP.
-- uses: exact_mart
SELECT customer_unique_id, total_gasto::DOUBLE AS total_gasto, categoria_mais_comprada
FROM exact_mart
WHERE estado_cliente = 'SP'
ORDER BY exact_mart.total_gasto DESC, customer_unique_id
LIMIT 10
