-- uses: pairings, team_history
-- Each side of the pairings, joined to all of its earlier games.
SELECT team, match_date, coalesce(len(last_five), 0)::INT AS form_games,
       coalesce(list_sum([game.points FOR game IN last_five]) / form_games, 1) AS ppg_recent,
       coalesce(list_sum([game.gf FOR game IN last_five]) / form_games, 1) AS gf_recent,
       coalesce(list_sum([game.ga FOR game IN last_five]) / form_games, 1) AS ga_recent,
       season_points, season_gd, games_played
FROM (
    SELECT side.team, side.match_date,
           max_by({points: points, gf: gf, ga: ga}, (past.match_date, match_id, venue = 'A'), 5)
               FILTER (match_id IS NOT NULL) AS last_five,
           coalesce(sum(points) FILTER (side.match_date - past.match_date <= 300), 0)::BIGINT AS season_points,
           coalesce(sum(gf::BIGINT - ga) FILTER (side.match_date - past.match_date <= 300), 0)::BIGINT AS season_gd,
           count(*) FILTER (side.match_date - past.match_date <= 300) AS games_played
    FROM (SELECT DISTINCT unnest([home, away]) AS team, match_date FROM pairings) AS side
    LEFT JOIN team_history AS past ON past.team = side.team AND past.match_date < side.match_date
    GROUP BY side.team, side.match_date
)
