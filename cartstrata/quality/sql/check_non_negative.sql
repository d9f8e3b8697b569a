-- The negative values of each amount column.
-- uses: amount_checks
SELECT table_name, column_name, negative_count AS violations, violations = 0 AS passed
FROM amount_checks
