-- The ten highest spenders of every state.
-- uses: exact_mart
SELECT estado_cliente,
       (row_number() OVER (state ORDER BY m.total_gasto DESC, customer_unique_id))::INT
           AS spend_rank,
       customer_unique_id, m.total_gasto::DOUBLE AS total_gasto, categoria_mais_comprada,
       m.total_gasto::DOUBLE / nullif(sum(m.total_gasto) OVER state, 0)::DOUBLE AS state_share
FROM exact_mart AS m
WHERE estado_cliente IS NOT NULL
WINDOW state AS (PARTITION BY estado_cliente)
QUALIFY spend_rank <= 10
