-- The wholly repeated rows of every export.
-- uses: bronze_quality_report
SELECT DISTINCT table_name, duplicate_rows AS violations, violations = 0 AS passed
FROM bronze_quality_report
