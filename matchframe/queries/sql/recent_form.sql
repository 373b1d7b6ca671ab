-- uses: team_history, team_states
SELECT match_id, venue, team, match_date, form_games, ppg_recent, gf_recent, ga_recent
FROM team_history JOIN team_states USING (team, match_date)
