-- Rows, nulls and repeated rows of every export.
-- uses: bronze_rows, bronze_columns
SELECT table_name, column_name, ordinal, 'string' AS data_type, count(file_pos) AS row_count,
       row_count - count(cells[ordinal]) AS null_count,
       row_count - count(DISTINCT cells) AS duplicate_rows
FROM bronze_columns LEFT JOIN bronze_rows USING (table_name)
GROUP BY table_name, column_name, ordinal
