-- uses: arrived_matches
SELECT match_date, home, away, count(*) AS copies, count(DISTINCT (home_goals, away_goals)) AS distinct_scores,
       first(match_id ORDER BY loaded_at, match_id) AS first_match_id,
       last(match_id ORDER BY loaded_at, match_id) AS last_match_id,
       last(home_goals ORDER BY loaded_at, match_id) AS home_goals,
       last(away_goals ORDER BY loaded_at, match_id) AS away_goals
FROM arrived_matches
GROUP BY match_date, home, away
HAVING count(*) > 1
