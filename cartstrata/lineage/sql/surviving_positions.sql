-- The position of every kept row.
-- uses: bronze_rows
SELECT table_name, min(file_pos) AS file_pos FROM bronze_rows GROUP BY table_name, key
