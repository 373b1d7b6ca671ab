-- uses: clean_results, pairing_features
SELECT match_id, f.* EXCLUDE (home, away) FROM clean_results JOIN pairing_features AS f USING (home, away, match_date)
