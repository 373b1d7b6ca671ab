-- uses: team_history, team_states
SELECT match_id, venue, team, match_date, season_points, season_gd, games_played
FROM team_history JOIN team_states USING (team, match_date)
