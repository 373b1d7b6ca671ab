-- uses: clean_results
SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points
FROM (
    SELECT match_id, 'H' AS venue, match_date, home AS team, away AS opponent, home_goals AS gf, away_goals AS ga
    FROM clean_results
    UNION ALL
    SELECT match_id, 'A', match_date, away, home, away_goals, home_goals FROM clean_results
)
