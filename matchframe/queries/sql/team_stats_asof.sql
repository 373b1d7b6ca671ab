-- uses: accepted_fixtures, team_states
SELECT fixture_id, venue, team_states.* EXCLUDE (form_games)
FROM (SELECT fixture_id, unnest(['H', 'A']) AS venue, unnest([home, away]) AS team, match_date FROM accepted_fixtures)
JOIN team_states USING (team, match_date)
