-- Scores from 1 to 5 by the share of customers who are strictly worse.
-- uses: exact_mart
SELECT customer_unique_id, (1 + 5 * (COLUMNS('_score') - 1) // everyone)::INT
FROM (
    SELECT customer_unique_id, count(*) OVER () AS everyone,
           rank() OVER (ORDER BY dias_desde_ultima_compra DESC) AS recency_score,
           rank() OVER (ORDER BY total_pedidos) AS frequency_score,
           rank() OVER (ORDER BY total_gasto) AS spend_score
    FROM exact_mart
    WHERE dias_desde_ultima_compra IS NOT NULL
)
