-- uses: team_stats_asof, team_history
SELECT team, count(*) AS sides,
       count(*) FILTER (debut IS NULL OR debut >= match_date) AS unknown_sides,
       count(*) FILTER (debut < match_date AND games_played = 0) AS dormant_sides,
       count(*) FILTER (games_played IN (1, 2)) AS thin_sides,
       min(match_date) FILTER (games_played < 3) AS first_date
FROM team_stats_asof LEFT JOIN (SELECT team, min(match_date) AS debut FROM team_history GROUP BY team) USING (team)
GROUP BY team
HAVING min(games_played) < 3
