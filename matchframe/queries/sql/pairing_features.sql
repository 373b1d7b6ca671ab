-- uses: pairing_records, team_states
SELECT p.home, p.away, p.match_date,
       abs(h.ppg_recent - a.ppg_recent) AS ppg_gap,
       abs(h.gf_recent - a.gf_recent) AS gf_gap,
       abs(h.ga_recent - a.ga_recent) AS ga_gap,
       h.gf_recent + a.gf_recent AS combined_goal_expectation,
       abs(h.season_points - a.season_points)::DOUBLE AS season_points_gap,
       abs(h.season_gd - a.season_gd)::DOUBLE AS season_gd_gap,
       h.ppg_recent AS home_ppg_recent,
       a.ppg_recent AS away_ppg_recent,
       h2h_draw_rate,
       least(h.games_played, a.games_played) AS min_games_played
FROM pairing_records AS p
JOIN team_states AS h ON h.team = p.home AND h.match_date = p.match_date
JOIN team_states AS a ON a.team = p.away AND a.match_date = p.match_date
