-- uses: clean_results, accepted_fixtures, preview_fixtures
-- Every pairing and day for which some query wants features.
SELECT home, away, match_date FROM clean_results
UNION SELECT home, away, match_date FROM accepted_fixtures
UNION SELECT home, away, match_date FROM preview_fixtures
