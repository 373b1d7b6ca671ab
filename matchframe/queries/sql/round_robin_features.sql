-- uses: preview_fixtures, pairing_features
SELECT league, f.* EXCLUDE (match_date) FROM preview_fixtures JOIN pairing_features AS f USING (home, away, match_date)
