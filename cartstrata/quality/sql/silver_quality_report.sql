-- Rows and nulls of every silver table. With one row per key, none can repeat.
-- uses: bronze_rows, bronze_columns
WITH kept AS (
    SELECT * FROM bronze_rows
    QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY file_pos) = 1
)
SELECT table_name, column_name, ordinal,
       CASE WHEN regexp_full_match(column_name, 'order_.*_(timestamp|date)')
            THEN 'timestamp_ntz' ELSE 'string' END AS data_type,
       count(file_pos) AS row_count,
       row_count - count(*) FILTER (
           CASE WHEN column_name = 'customer_zip_code_prefix'
                THEN regexp_matches(cells[ordinal], '[0-9]{5}')
                WHEN regexp_full_match(column_name, 'order_.*_(timestamp|at|date)')
                THEN trim(cells[ordinal]) <> ''
                ELSE cells[ordinal] IS NOT NULL END
       ) AS null_count,
       row_count - count(DISTINCT cells) AS duplicate_rows
FROM bronze_columns LEFT JOIN kept USING (table_name)
GROUP BY table_name, column_name, ordinal
