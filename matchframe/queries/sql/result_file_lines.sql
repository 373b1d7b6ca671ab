-- uses: current_result_files
-- The non-empty records of the accepted files as lists of fields, each beside its file's header.
-- A line that starts no sound record stands alone and has no fields.
WITH syntax AS (
    SELECT '(?:"(?:[^"]|"")*"\r?|(?:"(?:[^"\n]|"")*")?(?:[^",\n][^,\n]*)?)' AS one_field,
           one_field || '(?:,' || one_field || ')*' AS sound
), texts AS (
    SELECT current_result_files.file_name,
           [regexp_replace(line, '\r?\n$', '') FOR line IN regexp_extract_all(
               regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10), sound || '\n|[^\n]*\n')] AS lines
    FROM current_result_files JOIN result_files USING (download_id), syntax
), split AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 OR line NOT LIKE '%"%' THEN true ELSE regexp_full_match(line, sound) END AS is_sound,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts), syntax
    WHERE line <> ''
)
SELECT file_name, line_no, header,
       [CASE WHEN is_sound AND field NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN field END FOR field IN fields] AS fields
FROM split JOIN (SELECT file_name, fields AS header FROM split WHERE line_no = 1) USING (file_name)
WHERE list_has_all(header, ['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG'])
