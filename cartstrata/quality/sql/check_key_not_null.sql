-- The rows of every export that have a null in their key.
-- uses: key_integrity_report
SELECT table_name, null_key_rows AS violations, violations = 0 AS passed FROM key_integrity_report
