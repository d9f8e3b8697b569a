-- Every cell of every export.
-- uses: bronze_rows, bronze_columns
SELECT table_name, column_name, file_pos, key, cells[ordinal] AS cell_value
FROM bronze_rows JOIN bronze_columns USING (table_name)
