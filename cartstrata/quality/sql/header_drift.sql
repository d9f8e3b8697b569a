-- Columns that delivered headers lack or add.
-- uses: missing_header_columns
WITH differences AS (
    SELECT file_id, missing_column AS column_name, 'missing' AS difference
    FROM missing_header_columns
    UNION
    SELECT file_id, name, 'unexpected'
    FROM (SELECT file_id, table_name AS sent_as, unnest(header) AS name FROM parsed_files)
    ANTI JOIN bronze_columns ON table_name = 'raw_' || sent_as AND column_name = name
    WHERE sent_as IN ('orders', 'reviews')
)
SELECT table_name, column_name, difference, count(*) AS files, min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM differences JOIN landing_files USING (file_id)
GROUP BY ALL
