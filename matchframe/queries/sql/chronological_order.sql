-- uses: clean_results
SELECT match_id, row_number() OVER (ORDER BY match_date, match_id) AS sequence_no, match_date, home, away
FROM clean_results
