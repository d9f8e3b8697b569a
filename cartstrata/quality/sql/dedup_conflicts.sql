-- How dropped rows differ from the kept row of their key.
-- uses: bronze_rows, bronze_columns
WITH dropped AS (
    SELECT *, first_value(cells) OVER in_order AS kept FROM bronze_rows
    WINDOW in_order AS (PARTITION BY table_name, key ORDER BY file_pos)
    QUALIFY row_number() OVER in_order > 1
)
SELECT table_name, column_name, count(file_pos) AS dropped_rows,
       count(*) FILTER (cells[ordinal] IS DISTINCT FROM kept[ordinal]) AS differing_rows,
       count(DISTINCT key) FILTER (cells[ordinal] IS DISTINCT FROM kept[ordinal]) AS differing_keys,
       count(cells[ordinal]) FILTER (kept[ordinal] IS NULL) AS lost_values
FROM bronze_columns LEFT JOIN dropped USING (table_name)
WHERE NOT in_key
GROUP BY table_name, column_name
