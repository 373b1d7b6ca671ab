-- uses: arrived_matches, team_history
WITH pasts AS (
    SELECT side.team, side.match_date, side.match_date - past.match_date AS age, match_id, venue, points, gf, ga,
           epoch_us(loaded_at) < epoch_us(side.match_date::TIMESTAMP) AS known
    FROM (SELECT DISTINCT team, match_date FROM team_history) AS side
    LEFT JOIN (SELECT team_history.*, loaded_at FROM team_history JOIN match_results USING (match_id)) AS past
        ON past.team = side.team AND past.match_date < side.match_date
), states AS (
    SELECT team, match_date,
           coalesce(list_avg(max_by(points, (-age, match_id, venue = 'A'), 5) FILTER (known)), 1) AS ppg,
           coalesce(list_avg(max_by(gf, (-age, match_id, venue = 'A'), 5) FILTER (known)), 1) AS scored,
           coalesce(list_avg(max_by(ga, (-age, match_id, venue = 'A'), 5) FILTER (known)), 1) AS conceded,
           coalesce(sum(points) FILTER (known AND age <= 300), 0) AS season_points,
           coalesce(sum(gf::BIGINT - ga) FILTER (known AND age <= 300), 0) AS season_gd,
           count(*) FILTER (known AND age <= 300) AS games,
           count(*) FILTER (NOT known) AS unseen
    FROM pasts
    GROUP BY team, match_date
), records AS (
    SELECT p.home, p.away, p.match_date, coalesce(avg(past.is_draw), 0.25) AS h2h_draw_rate
    FROM (SELECT DISTINCT home, away, match_date FROM clean_results) AS p
    LEFT JOIN arrived_matches AS past
        ON least(past.home, past.away) = least(p.home, p.away)
        AND greatest(past.home, past.away) = greatest(p.home, p.away)
        AND past.match_date < p.match_date
        AND epoch_us(past.loaded_at) < epoch_us(p.match_date::TIMESTAMP)
    GROUP BY p.home, p.away, p.match_date
)
SELECT match_id, m.match_date, abs(h.ppg - a.ppg) AS ppg_gap, abs(h.scored - a.scored) AS gf_gap,
       abs(h.conceded - a.conceded) AS ga_gap, h.scored + a.scored AS combined_goal_expectation,
       abs(h.season_points - a.season_points)::DOUBLE AS season_points_gap,
       abs(h.season_gd - a.season_gd)::DOUBLE AS season_gd_gap,
       h.ppg AS home_ppg_recent, a.ppg AS away_ppg_recent, h2h_draw_rate,
       least(h.games, a.games) AS min_games_played, h.unseen + a.unseen AS unseen_games
FROM clean_results AS m
JOIN records USING (home, away, match_date)
JOIN states AS h ON h.team = m.home AND h.match_date = m.match_date
JOIN states AS a ON a.team = m.away AND a.match_date = m.match_date
