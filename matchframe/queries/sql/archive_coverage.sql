-- uses: file_matches, clean_results
WITH expected AS (
    SELECT *, league || '_' || season || '.csv' AS name
    FROM (SELECT *, unnest(['2122', '2223', '2324', '2425']) AS season FROM leagues)
)
SELECT league, season, league_code,
       CASE WHEN name IN (SELECT file_name FROM file_matches) THEN 'loaded'
            WHEN name IN (SELECT file_name FROM current_result_files) THEN 'unusable'
            WHEN name IN (SELECT file_name FROM result_files) THEN 'failed' ELSE 'missing' END AS status,
       (SELECT count(*) FROM file_matches WHERE file_name = name) AS file_matches,
       (SELECT count(*) FROM clean_results AS m WHERE m.league = expected.league AND m.season = expected.season)
           AS stored_matches
FROM expected
