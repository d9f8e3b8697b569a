-- The nulls in every column.
-- uses: bronze_quality_report
SELECT table_name, column_name, null_count FROM bronze_quality_report
