-- The cells of the first ten rows of every export.
-- uses: bronze_cells
SELECT table_name, (dense_rank() OVER (PARTITION BY table_name ORDER BY file_pos))::INT AS row_no,
       column_name, cell_value
FROM bronze_cells
QUALIFY row_no <= 10
