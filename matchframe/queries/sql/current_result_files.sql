SELECT file_name, download_id,
       nullif(regexp_extract(file_name, '(?s)^(.+)_(\d{4})\.csv$', 1), '') AS league,
       nullif(regexp_extract(file_name, '(?s)^(.+)_(\d{4})\.csv$', 2), '') AS season,
       coalesce(strlen(csv_text), 0) AS size_bytes,
       count(*) OVER (PARTITION BY file_name) AS attempts,
       count(*) FILTER (NOT succeeded) OVER (PARTITION BY file_name) AS failures
FROM (SELECT *, coalesce(http_status < 400, false) AS succeeded FROM result_files WHERE ends_with(file_name, '.csv'))
QUALIFY succeeded
    AND row_number() OVER (PARTITION BY file_name ORDER BY succeeded DESC, fetched_at DESC, download_id DESC) = 1
