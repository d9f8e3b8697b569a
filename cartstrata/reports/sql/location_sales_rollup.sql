-- The mart by city, by state and overall.
-- uses: exact_mart
WITH placed AS (
    SELECT 'city' AS grain, * FROM exact_mart
    UNION ALL
    SELECT 'state', * REPLACE (NULL AS cidade_cliente) FROM exact_mart
    UNION ALL
    SELECT 'all', * REPLACE (NULL AS estado_cliente, NULL AS cidade_cliente) FROM exact_mart
), voted AS (
    SELECT *, count(categoria_mais_comprada) OVER (
        PARTITION BY grain, estado_cliente, cidade_cliente, categoria_mais_comprada
    ) AS votes
    FROM placed
)
SELECT grain, estado_cliente, cidade_cliente, count(*) AS customers,
       count(*) FILTER (total_pedidos > 1) AS repeat_customers,
       sum(total_pedidos)::BIGINT AS order_count, sum(total_gasto)::DOUBLE AS spend,
       first(categoria_mais_comprada ORDER BY votes DESC, categoria_mais_comprada) AS top_category
FROM voted
GROUP BY ALL
