-- The rows that each table keeps and drops on its way to silver.
-- uses: key_integrity_report
SELECT table_name, row_count AS rows_in, row_count - extra_rows AS rows_out,
       extra_rows AS rows_dropped
FROM key_integrity_report
