-- Null and repeated natural keys of every export.
-- uses: bronze_rows, bronze_columns
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (list_count(key) < len(key)), 0)::BIGINT AS null_key_rows,
       row_count - count(copies) AS extra_rows, count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(max(copies), 0) AS max_rows_per_key
FROM (SELECT DISTINCT table_name FROM bronze_columns)
LEFT JOIN (
    SELECT table_name, key, count(*) AS copies FROM bronze_rows GROUP BY ALL
) USING (table_name)
GROUP BY table_name
