-- Landing files whose content had already come.
SELECT file_id, table_name, received_at,
       first_value(file_id) OVER (PARTITION BY table_name, content ORDER BY received_at, file_id)
           AS first_file_id
FROM landing_files
WHERE content <> ''
QUALIFY file_id <> first_file_id
