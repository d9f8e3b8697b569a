-- The rows of every export beyond the first of their key.
-- uses: key_integrity_report
SELECT table_name, extra_rows AS violations, violations = 0 AS passed FROM key_integrity_report
