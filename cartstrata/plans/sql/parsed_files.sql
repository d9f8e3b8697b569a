-- Each landing file's header, data records and status.
WITH grammar AS (
    SELECT '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?' AS a_field,
           a_field || '(?:,' || a_field || ')*\n' AS a_record
), texts AS (
    SELECT *, regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10) AS body,
           regexp_extract(body, '^(?:' || a_record || ')*') AS complete
    FROM landing_files, grammar
), split AS (
    SELECT *, [
        [
            CASE WHEN field[2] = '"' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
            FOR field
            IN regexp_extract_all(',' || regexp_replace(line, '\r?\n$', ''), ',' || a_field)
        ]
        FOR line IN regexp_extract_all(complete, a_record)
        IF NOT regexp_full_match(line, '\r?\n')
    ] AS lines
    FROM texts
)
SELECT file_id, table_name, received_at, lines[1] AS header, lines[2:] AS records,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN complete <> body THEN 'malformed'
            WHEN len(lines) = 0 THEN 'no_columns'
            WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'malformed'
            WHEN len(lines) = 1 THEN 'skipped'
            ELSE 'loaded' END AS status
FROM split
