-- uses: accepted_fixtures, pairing_features
SELECT fixture_id, f.* EXCLUDE (home, away)
FROM accepted_fixtures JOIN pairing_features AS f USING (home, away, match_date)
