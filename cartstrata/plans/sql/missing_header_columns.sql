-- The required columns that a landing file's header lacks.
-- uses: parsed_files, bronze_columns
SELECT file_id, parsed_files.table_name, column_name AS missing_column
FROM parsed_files
JOIN bronze_columns ON bronze_columns.table_name = 'raw_' || parsed_files.table_name
WHERE parsed_files.table_name IN ('orders', 'reviews') AND NOT list_contains(header, column_name)
