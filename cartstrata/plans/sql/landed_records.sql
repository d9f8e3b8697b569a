-- Each record of a loaded file, as a map from header name to value.
-- uses: parsed_files, patterns
SELECT file_id, table_name, received_at, record_no::INT AS record_no,
       map_from_entries([
           (name, [v FOR v IN [fields[list_position(header, name)]] IF v NOT IN null_words][1])
           FOR name IN list_distinct(header)
       ]) AS field
FROM (
    SELECT * EXCLUDE (records), unnest(records) AS fields,
           generate_subscripts(records, 1) AS record_no
    FROM parsed_files
    WHERE status = 'loaded'
), patterns
