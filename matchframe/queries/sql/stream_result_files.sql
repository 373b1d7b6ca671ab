-- uses: file_matches
SELECT file_name, download_id,
       (SELECT count(*) FROM scan_result_files AS s WHERE s.file_name = c.file_name) AS records,
       count(match_date) AS matches, count(*) FILTER (is_draw = 1) AS draws, max(match_date) AS last_date
FROM current_result_files AS c LEFT JOIN file_matches USING (file_name)
GROUP BY c.file_name, download_id
