-- The columns and row count of every export.
-- uses: bronze_quality_report
SELECT table_name, column_name, data_type, row_count FROM bronze_quality_report
