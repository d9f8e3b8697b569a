-- What becomes of each landing file, and which load its table then holds.
-- uses: parsed_files
SELECT file_id, table_name, status,
       CASE WHEN status = 'loaded' THEN len(records) ELSE 0 END AS rows_loaded,
       last_value(CASE WHEN status = 'loaded' THEN file_id END IGNORE NULLS)
           OVER (PARTITION BY table_name ORDER BY received_at, file_id) AS current_file_id
FROM parsed_files
