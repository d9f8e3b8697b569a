-- The rows that a refresh writes to each table.
-- uses: silver_row_counts, exact_mart
SELECT 'bronze' AS layer, table_name, rows_in AS rows_written,
       CASE WHEN rows_in = 0 THEN 'skipped' ELSE 'loaded' END AS status
FROM silver_row_counts
UNION ALL
SELECT 'silver', table_name, rows_out, 'loaded' FROM silver_row_counts
UNION ALL
SELECT 'gold', 'dm_vendas_clientes', count(*), 'loaded' FROM exact_mart
