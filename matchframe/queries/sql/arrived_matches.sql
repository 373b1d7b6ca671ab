-- uses: clean_results
SELECT clean_results.*, loaded_at FROM clean_results JOIN match_results USING (match_id)
