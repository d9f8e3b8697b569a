-- How many rows fill each declared column.
-- uses: bronze_quality_report
SELECT table_name, column_name, true AS is_present, row_count - null_count AS filled_rows
FROM bronze_quality_report
