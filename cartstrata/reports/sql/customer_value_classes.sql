-- Customers ranked by spend, in classes by cumulative share.
-- uses: exact_mart
SELECT customer_unique_id, spend::DOUBLE AS total_gasto, spend_rank,
       so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - spend) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - spend) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS value_class
FROM (
    SELECT customer_unique_id, total_gasto AS spend, row_number() OVER ranked AS spend_rank,
           sum(total_gasto) OVER ranked AS so_far, sum(total_gasto) OVER () AS overall
    FROM exact_mart
    WHERE total_gasto > 0
    WINDOW ranked AS (ORDER BY total_gasto DESC, customer_unique_id)
)
